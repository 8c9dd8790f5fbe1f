"""Spelling variants: words one edit apart, grouped under their most frequent form.

Two words are one edit apart exactly if their common prefix and common suffix together reach the
longer one's length minus one. Words are compared as rows of padded code-point matrices, block against
block. Only words that already agree in part meet in a block: the edit lies in the last third of the
longer word, in its first third or between, so a pair shares the first two thirds, the last two thirds,
or both outer thirds. Each pair belongs to one of these cases, so it is found once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.skew import salted_join
from strata.workspace import ensure_checkpoint_dir

MIN_LENGTH = 5
MIN_COUNT = 3
#: A form occurs at least this many times as often as its variant.
FORM_RATIO = 2

#: Different words that a task counts before it passes the counts on.
COUNTED_WORDS = 500_000
#: Words of a block, and rows that one task compares.
BLOCK = 2048
TASK_ROWS = 200_000
#: Code points compared at once.
COMPARED = 1 << 23

# Latin-1 letters as words have them: A-Z lower-cased, the upper half from À on, and all else a space.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def latin_words(text: str | None) -> list[bytes]:
    """The runs of Latin letters of a text, in Latin-1, lower-cased where they are ASCII."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS).split()


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) of the words of `text` with at least `MIN_LENGTH` letters and `MIN_COUNT` occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                totals.update(w for w in latin_words(text.as_py()) if len(w) >= MIN_LENGTH)
                if len(totals) > COUNTED_WORDS:
                    yield from rows_of(totals)
                    totals.clear()
        yield from rows_of(totals)

    def rows_of(totals: Counter[bytes]) -> Iterator[pa.RecordBatch]:
        words, counts = list(totals), pa.array(totals.values(), pa.int64())
        for k in range(0, len(words), 50_000):
            some = pa.array([w.decode("latin-1") for w in words[k : k + 50_000]], pa.string())
            yield pa.RecordBatch.from_arrays([some, counts.slice(k, 50_000)], ["word", "n"])

    counted = texts.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def comparable_words(words: DataFrame) -> DataFrame:
    """(longer, case, key, word, n): every word once per length that a pair's longer word may have, and
    per part that such a pair may share. Only words with equal keys can be one edit apart."""
    rows = words.withColumn("longer", F.explode(F.array(F.length("word"), F.length("word") + 1)))
    rows = rows.withColumn("most", F.expr("int((2 * longer + 2) div 3)")).withColumn("least", F.expr("longer - most"))
    shared = ["left(word, most)", "right(word, most)", "left(word, least) || right(word, least)"]
    cases = [F.struct(F.lit(k).alias("case"), F.xxhash64(F.lit(k), "longer", F.expr(part)).alias("key")) for k, part in enumerate(shared)]
    return rows.withColumn("found", F.explode(F.array(*cases))).select("longer", "found.case", "found.key", "word", "n")


def in_tiles(rows: DataFrame) -> DataFrame:
    """(longer, case, word, n, tile, side): words with equal keys share a tile. Many such words are cut
    into blocks with a tile for every two blocks, so that no task gets them all. `side` tells the two
    blocks of a tile apart; it is -1 where a block meets itself."""
    groups = rows.groupBy("key").agg(F.count(F.lit(1)).alias("words")).where("words > 1")
    rows = salted_join(rows, groups, "key", "inner").withColumn("blocks", F.ceil(F.col("words") / BLOCK).cast("int"))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    side = F.when(F.col("block") == F.col("other"), -1).otherwise((F.col("block") > F.col("other")).cast("int"))
    tile = F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other"))
    return rows.select("longer", "case", "word", "n", tile.alias("tile"), side.alias("side"))


def _agreeing(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many columns each two rows share before the first that differs, the last one left out."""
    differ = left != right
    differ[:, -1] = True
    return differ.argmax(1)


def single_edits(ahead: np.ndarray, case: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which of the pairs (left, right) of rows are one edit apart, with a longer word as long as a row
    and under the rows' `case`. Rows hold different words, padded with a zero if one letter shorter."""
    longer = ahead.shape[1]
    short = ahead[:, -1] == 0
    behind = ahead[:, ::-1].copy()
    behind[short, :-1], behind[short, -1] = behind[short, 1:], 0
    prefix, suffix = _agreeing(ahead[left], ahead[right]), _agreeing(behind[left], behind[right])
    most = (2 * longer + 2) // 3
    own_case = np.where(prefix >= most, 0, np.where(prefix < longer - most, 1, 2))
    return (prefix + suffix >= longer - 1) & ~(short[left] & short[right]) & (own_case == case[left])


def _compare(longer: int, rows: pa.Table) -> pa.Table:
    """The near words found in the tiles of `rows`, whose pairs have a longer word of `longer` letters."""
    words = np.array([w.encode("latin-1") for w in rows.column("word").to_pylist()], dtype=f"S{longer}")
    n, tile, side, case = (rows.column(c).to_numpy() for c in ("n", "tile", "side", "case"))
    rank = np.empty(len(words), dtype=np.int64)
    by_count = np.lexsort((words, -n))
    rank[by_count] = np.arange(len(words))
    ahead = words.view(np.uint8).reshape(len(words), longer)
    # A word's partners are the rest of its own block, or the whole other block of the tile.
    new = np.concatenate([[True], tile[1:] != tile[:-1]])
    begins = np.flatnonzero(new)
    end = np.append(begins[1:], len(words))[np.cumsum(new) - 1]
    other = np.concatenate([[True], new[1:] | (side[1:] != side[:-1])])
    other_end = np.append(np.flatnonzero(other)[1:], len(words))[np.cumsum(other) - 1]
    first = np.where(side < 0, np.arange(len(words)) + 1, other_end)
    partners = end - first
    near, best = np.zeros(len(words), dtype=np.int64), np.full(len(words), len(words))
    left = np.flatnonzero(partners)
    while len(left):
        take = max(1, int(np.searchsorted(np.cumsum(partners[left]), COMPARED // longer)))
        some, left = left[:take], left[take:]
        count = partners[some]
        x = np.repeat(some, count)
        y = np.arange(len(x)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first[some], count)
        low, high = some[0], y.max() + 1
        found = single_edits(ahead[low:high], case[low:high], x - low, y - low)
        for a, b in ((x[found], y[found]), (y[found], x[found])):
            near += np.bincount(a, minlength=len(words))
            np.minimum.at(best, a, rank[b])
    hit = np.flatnonzero(near)
    form = by_count[best[hit]]
    return pa.table({"word": rows.column("word").take(hit), "n_near": near[hit], "form": rows.column("word").take(form), "form_n": n[form]})


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n) of the words that have any other one edit away: how many, and the
    most frequent of them. Equally frequent ones rank in order of their code points."""
    tiles = in_tiles(comparable_words(words)).checkpoint()
    tasks = 1 + tiles.count() // TASK_ROWS

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by([("longer", "ascending"), ("tile", "ascending"), ("side", "ascending")])
        lengths = group.column("longer").to_numpy()
        begins = np.flatnonzero(np.concatenate([[True], lengths[1:] != lengths[:-1]]))
        return pa.concat_tables(_compare(int(lengths[a]), group.slice(a, b - a)) for a, b in zip(begins, np.append(begins[1:], len(lengths))))

    found = tiles.groupBy(F.pmod("tile", F.lit(tasks)).alias("task")).applyInArrow(compare, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.rank")).alias("form_n")
    )


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) of every row of `forms` (word, form): the last word that forms lead to. Each round
    doubles the steps taken, and a form is more frequent than its word, so there are few rounds."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = salted_join(roots, further, "root").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(texts: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of the words of all rows' `text`.

    Words are runs of Latin letters, A-Z lower-cased, with at least `MIN_LENGTH` letters and `MIN_COUNT`
    occurrences (n). n_near counts the words that differ by one inserted, deleted or replaced letter. The
    most frequent of them is the word's form if it occurs `FORM_RATIO` times as often (form_n), else form
    and form_n are null; root is where forms lead to, the word itself if it has none. Null and empty texts
    have no words; repeated rows count each time; other columns are ignored.
    """
    ensure_checkpoint_dir(texts.sparkSession)
    words = count_words(texts).checkpoint()
    found = words.join(near_words(words), "word", "left")
    frequent = F.col("form_n") >= FORM_RATIO * F.col("n")
    found = found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("form")).alias("form"), F.when(frequent, F.col("form_n")).alias("form_n")
    ).checkpoint()
    roots = follow_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
