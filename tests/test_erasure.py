import pytest

from strata.plans import erasure, layers
from tests.compare import spark_rows


def lake_rows(spark, lake: str) -> dict:
    tables = [*erasure.CLIENT_TABLES, ("bronze", "products")]
    return {t: sorted(spark_rows(spark.read.parquet(layers.table_path(lake, *t))), key=repr) for t in tables}


def requests(spark, lake: str, n: int = 40):
    """Made-up requests: some stored clients, spelt otherwise, one twice, an unknown one and null."""
    ids = [r.client_id for r in spark.read.parquet(f"{lake}/bronze/clients").where("client_id is not null").orderBy("client_id").limit(n).collect()]
    return spark.createDataFrame([(f"\t{i.upper()} ",) for i in ids] + [(ids[0],), ("nobody",), (None,)], "client_id string"), {i.strip().lower() for i in ids}


def expected(rows: dict, gone: set) -> dict:
    """The rows that stay; client_id is the first column of every table but products."""
    stays = lambda row: row[0] is None or row[0].strip().lower() not in gone
    return {t: values if t[1] == "products" else [v for v in values if stays(v)] for t, values in rows.items()}


def test_erased_clients_are_gone_and_others_stay(spark, sf0001, tmp_path):
    lake = str(tmp_path / "lake")
    layers.full_refresh(spark, sf0001, lake)
    before = lake_rows(spark, lake)
    wanted, gone = requests(spark, lake)
    report = {(r.layer, r.table_name): (r.removed_rows, r.kept_rows) for r in erasure.erase_clients(spark, lake, wanted).collect()}
    after = lake_rows(spark, lake)
    assert after == expected(before, gone)
    assert report == {t: (len(before[t]) - len(after[t]), len(after[t])) for t in erasure.CLIENT_TABLES}
    assert all(removed for removed, _ in report.values())
    again = erasure.erase_clients(spark, lake, wanted).collect()
    assert all(r.removed_rows == 0 for r in again) and lake_rows(spark, lake) == after
    layers.silver_layer(spark, lake)
    layers.gold_layer(spark, lake)
    assert lake_rows(spark, lake) == after


@pytest.mark.parametrize("replaced", [0, 3, 5, 6, 7])
def test_a_stopped_erasure_can_be_repeated(spark, sf0001, tmp_path, monkeypatch, replaced):
    lake = str(tmp_path / "lake")
    layers.full_refresh(spark, sf0001, lake)
    before = lake_rows(spark, lake)
    wanted, gone = requests(spark, lake)
    erasure.stage_erasure(spark, lake, wanted)
    write, written = erasure.write_table, []

    def stop_midway(rows, path, **names):
        """Stops as a lost driver would: the table to be replaced is already empty."""
        if len(written) == replaced:
            write(rows.limit(0), path)
            raise RuntimeError("stopped")
        written.append(path)
        write(rows, path, **names)

    monkeypatch.setattr(erasure, "write_table", stop_midway)
    with pytest.raises(RuntimeError, match="stopped"):
        erasure.finish_erasure(spark, lake)
    monkeypatch.setattr(erasure, "write_table", write)
    erasure.erase_clients(spark, lake, wanted)
    assert lake_rows(spark, lake) == expected(before, gone)


def test_an_erasure_stopped_between_moved_files_can_be_repeated(spark, sf0001, tmp_path, monkeypatch):
    lake = str(tmp_path / "lake")
    layers.full_refresh(spark, sf0001, lake)
    before = lake_rows(spark, lake)
    wanted, gone = requests(spark, lake)
    erasure.stage_erasure(spark, lake, wanted)
    staged = {f.name for f in (tmp_path / "lake/_erasure/silver/clients").glob("part-*")}
    move = erasure._move_files

    def stop_midway(session, source, target):
        if source.endswith("gold/clients_address"):
            raise RuntimeError("stopped")
        move(session, source, target)

    monkeypatch.setattr(erasure, "_move_files", stop_midway)
    with pytest.raises(RuntimeError, match="stopped"):
        erasure.finish_erasure(spark, lake)
    monkeypatch.setattr(erasure, "_move_files", move)
    erasure.finish_erasure(spark, lake)
    assert lake_rows(spark, lake) == expected(before, gone)
    # The staged files themselves became the table: its rows were not written a second time.
    assert staged <= {f.name for f in (tmp_path / "lake/silver/clients").glob("part-*")}
    assert not list((tmp_path / "lake/_erasure").glob("*/*/part-*"))
