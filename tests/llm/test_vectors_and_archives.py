"""Vector search against brute force, and web archives by exact round trips."""

import hashlib
import io
import zipfile

import numpy as np
import pytest

from strata.llm import vantage, web_archives, zip_reader
from strata.workspace import fresh_folder


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    points = np.concatenate([rng.normal(size=(600, 8)), np.ones((300, 8))])
    rows = [(k, p.tolist()) for k, p in enumerate(points)] + [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (5, points[5].tolist())]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>")
    found = {}
    for r in vantage.nearest(vectors, vectors.where("id % 100 = 0"), shards=3).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    for query in range(0, 900, 100):
        distance = np.sqrt(((points - points[query]) ** 2).sum(1))
        distance[query] = np.inf
        assert found[query] == np.lexsort((np.arange(900), distance))[:10].tolist()
    assert set(found) == set(range(0, 900, 100))


def test_archives_round_trip(spark):
    large = "<p>" + "long page " * 200
    pages = [(1, "http://a.example/", large), (2, None, large), (3, "u", "small"), (4, "u", "small"), (5, "u", None), (6, "u", "é\r\n\r\n" * 400)]
    packages = web_archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), fresh_folder(spark, "archives")).checkpoint()
    found = {r.page_id: r for r in web_archives.read_archives(packages).collect()}
    assert found[1].record_type == "revisit" and found[1].refers_to == 2 and found[2].record_type == "response"
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert page_id == 1 or (bytes(found[page_id].payload) == payload and found[page_id].refers_to is None)


def test_archives_keep_pages_without_id(spark):
    large = "<p>" + "long page " * 200
    pages = spark.createDataFrame([(None, "u", "small"), (None, "u", large), (3, "u", large)], "page_id long, url string, html string")
    packages = web_archives.write_archives(pages, fresh_folder(spark, "archives")).checkpoint()
    found = {(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in web_archives.read_archives(packages).collect()}
    assert found == {(None, 5, "response", None), (None, len(large), "revisit", 3), (3, len(large), "response", None)}


class Bytes:
    def __init__(self, data: bytes):
        self.data = data

    def size(self) -> int:
        return len(self.data)

    def read_at(self, nbytes: int, offset: int) -> bytes:
        return self.data[offset : offset + nbytes]


def test_zip_directory_with_zip64_members():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        with package.open("wide.bin", "w", force_zip64=True) as member:
            member.write(b"wide")
        package.writestr("plain.txt", b"plain")
        package.comment = b"a comment"
    file = Bytes(out.getvalue())
    members = zip_reader.read_directory(file)
    assert [m.name for m in members] == ["wide.bin", "plain.txt"]
    assert [file.read_at(m.size, zip_reader.data_start(file, m)) for m in members] == [b"wide", b"plain"]
    with pytest.raises(ValueError):
        zip_reader.read_directory(Bytes(b"not an archive"))
