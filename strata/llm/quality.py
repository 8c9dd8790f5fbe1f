"""Quality rules: fixed text rules plus robust multivariate outliers per language and source.

Every text is reduced to a few statistics. For each (language, source) a minimum-covariance-
determinant estimate describes the ordinary documents: starting from medians and quartiles,
repeated steps keep the `SHARE` of documents with the smallest Mahalanobis distance and take their
mean and covariance, until the determinant stops falling. Documents far outside the estimate with the
smallest determinant are rejected.

All steps are aggregations that combine on the map side, and estimates are sent to the documents, so a
source holding a third of the rows costs no task its whole group. Small groups lean on their language's pooled estimate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.own_columns import OWN, give_back, set_aside
from strata.llm.words import SPACE, hash_spans, documents_of, mix, pieces, split_words, windows
from strata.operators.skew import hot_keys, salted_join
from strata.workspace import ensure_checkpoint_dir

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

#: Share of each group's documents that the robust estimate is taken from.
SHARE = 0.75
#: The steps end once no group's determinant falls by this share.
LEAST_FALL = 0.001
#: Documents of the language's pooled estimate that count with each group's own.
PRIOR_DOCUMENTS = 30
#: Squared distances above this are outliers.
MAX_DISTANCE = 200.0
#: Up to this many groups, their estimates (about 300 bytes each) are sent to all tasks.
SENT_GROUPS = 50_000

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True
UPPER = np.zeros(256, dtype=bool)
UPPER[ord("A") : ord("Z") + 1] = True
MARKS = np.zeros(256, dtype=bool)
MARKS[[c for c in range(0x21, 0x7F) if not chr(c).isalnum()]] = True

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks"]

#: The transformed statistics with the least standard deviation each is credited with; shares that
#: are zero in nearly all documents would otherwise have none.
FEATURES = {
    "word_length": ("ln((word_chars + 5D) / (n_words + 1D))", 0.08),
    "symbols": ("sqrt(n_symbols / (word_chars + 1D))", 0.04),
    "repeats": ("sqrt(n_repeat_words / (n_words + 1D))", 0.08),
    "upper": ("sqrt(n_upper / (word_chars + 1D))", 0.04),
    "marks": ("sqrt(n_marks / (word_chars + 1D))", 0.04),
}
P = len(FEATURES)
CELLS = [(i, j) for i in range(P) for j in range(i, P)]


def text_statistics(documents: DataFrame) -> DataFrame:
    """doc_id, lang, source and the `COUNTS` of each row's whole text; null text counts as empty."""
    columns = [F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"), "text"]
    return _measured(documents.select(*columns), ["doc_id", "lang", "source"]).select("doc_id", "lang", "source", "_counts.*")


def _measured(documents: DataFrame, columns: list[str]) -> DataFrame:
    """The `columns` of every row, and `_counts` with the `COUNTS` of its text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in pieces(batch, "text"):
                counts = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in _counts(data, offsets)], COUNTS)
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in columns), counts], [*columns, "_counts"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(*columns).schema)
    return documents.mapInArrow(measure, f"{schema}, _counts struct<{', '.join(f'{c}: bigint' for c in COUNTS)}>")


def _counts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The `COUNTS` of every document of a piece."""

    def per_document(marked: np.ndarray, edges: np.ndarray = offsets) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(marked)])
        return np.diff(total[edges])

    words = split_words(data, offsets)
    n_words = np.diff(words.first)
    solid = ~SPACE[data] & ((data & 0xC0) != 0x80)
    raw = data.tobytes()
    n_dup_lines = []
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        lines = [line for line in raw[a:b].split(b"\n") if line.strip()]
        n_dup_lines.append(len(lines) - len(set(lines)))
    repeated = _repeated_words(hash_spans(data, words.start, words.end), n_words)
    return [
        n_words, per_document(solid), per_document(SYMBOLS[data]), np.array(n_dup_lines),
        per_document(repeated, words.first), per_document(UPPER[data]), per_document(MARKS[data]),
    ]


def _repeated_words(h: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Whether each word lies in a window of `REPEAT_WINDOW` words found twice in its document."""
    document = documents_of(n_words)
    keys = windows(h, REPEAT_WINDOW)
    inside = np.flatnonzero(document[: len(keys)] == document[REPEAT_WINDOW - 1 :][: len(keys)])
    keys = mix(keys[inside] + document[inside].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    change = np.zeros(len(h) + 1, dtype=np.int64)
    if len(twice):
        at = inside[twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys]
        change[at] += 1
        change[at + REPEAT_WINDOW] -= 1
    return np.cumsum(change[:-1]) > 0


def _distance() -> F.Column:
    """Squared Mahalanobis distance of a row's features from its group's estimate."""
    off = [f"({f} - centre[{i}])" for i, f in enumerate(FEATURES)]
    return F.expr(" + ".join(f"{1 if i == j else 2} * inverse[{i * P + j}] * {off[i]} * {off[j]}" for i, j in CELLS))


def _estimate(sums: pd.DataFrame) -> pd.DataFrame:
    """Each group's centre and inverse covariance from its own and its language's sums."""
    floor = np.diag([least**2 for _, least in FEATURES.values()])
    n, whole = sums["n"].to_numpy(float), sums["family_n"].to_numpy(float)

    def moments(prefix: str, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = np.stack([sums[f"{prefix}{i}"] for i in range(P)], 1) / count[:, None]
        square = np.empty((len(sums), P, P))
        for i, j in CELLS:
            square[:, i, j] = square[:, j, i] = sums[f"{prefix}{i}_{j}"] / count
        return mean, square - mean[:, :, None] * mean[:, None, :]

    (mean, cov), (family_mean, family_cov) = moments("s", n), moments("f", whole)
    own = (n / (n + PRIOR_DOCUMENTS))[:, None]
    centre = own * mean + (1 - own) * family_mean
    spread = own[:, :, None] * cov + (1 - own[:, :, None]) * family_cov + floor
    inverse = np.linalg.inv(spread).reshape(len(sums), P * P)
    return pd.DataFrame({"grp": sums["grp"], "volume": np.linalg.slogdet(spread)[1], "centre": list(centre), "inverse": list(inverse)})


def _with_group(rows: DataFrame, groups: DataFrame, hot: dict | None) -> DataFrame:
    """`rows` with the columns that `groups` has for their `grp`. `hot` has the rows of the largest groups,
    which are then spread over several tasks; it is None if there are few enough groups to send them all."""
    return rows.join(F.broadcast(groups), "grp", "left") if hot is None else salted_join(rows, groups, "grp", hot=hot, rows_per_bucket=100_000)


def robust_estimates(features: DataFrame, share: float = SHARE) -> tuple[DataFrame, dict | None]:
    """(grp, centre, inverse, scale): the minimum-covariance-determinant estimate of each group of
    `features`; `scale` brings the median squared distance to that of a normal sample. Also returns the
    `hot` groups as `_with_group` takes them."""
    quartiles = features.groupBy("grp").agg(*[F.percentile_approx(f, [0.25, 0.5, 0.75], 1000).alias(f) for f in FEATURES])
    widths = [f"pow(({f}[2] - {f}[0]) / 1.349D, 2) + {least**2}D" for f, (_, least) in FEATURES.items()]
    estimates = quartiles.select(
        "grp", F.lit(float("inf")).alias("volume"), F.array(*[F.col(f)[1] for f in FEATURES]).alias("centre"),
        F.array(*[F.expr(f"1 / ({widths[i]})") if i == j else F.lit(0.0) for i in range(P) for j in range(P)]).alias("inverse"),
    ).checkpoint()
    hot = None if estimates.count() <= SENT_GROUPS else hot_keys(features, "grp")
    products = [F.sum(F.col(f)).alias(f"s{i}") for i, f in enumerate(FEATURES)]
    names = list(FEATURES)
    products += [F.sum(F.col(names[i]) * F.col(names[j])).alias(f"s{i}_{j}") for i, j in CELLS]
    cells = [str(i) for i in range(P)] + [f"{i}_{j}" for i, j in CELLS]
    best, falling = estimates, True
    while falling:
        placed = _with_group(features, estimates, hot).withColumn("distance", _distance())
        limits = placed.groupBy("grp").agg(F.percentile_approx("distance", share, 1000).alias("most"))
        sums = _with_group(placed, limits, hot).where("distance <= most").groupBy("family", "grp").agg(F.count(F.lit(1)).alias("n"), *products)
        sums = sums.checkpoint()
        family = sums.groupBy("family").agg(F.sum("n").alias("family_n"), *[F.sum(f"s{c}").alias(f"f{c}") for c in cells])
        estimates = sums.join(family, "family").mapInPandas(
            lambda frames: map(_estimate, frames), "grp string, volume double, centre array<double>, inverse array<double>"
        ).checkpoint()
        # Each group keeps its smallest determinant, which has a least value, so the steps come to an end.
        fall = F.max(F.when(F.col("step") == 0, F.col("volume"))) - F.min("volume") > LEAST_FALL
        both = best.withColumn("step", F.lit(0)).unionByName(estimates.withColumn("step", F.lit(1)))
        best = both.groupBy("grp").agg(F.min(F.struct("volume", "centre", "inverse")).alias("best"), fall.alias("fell")).select("grp", "best.*", "fell").checkpoint()
        falling = not best.where("fell").isEmpty()
        best = best.drop("fell")
    normal_median = P * (1 - 2 / (9 * P)) ** 3
    scale = _with_group(features, best, hot).groupBy("grp").agg(
        (F.greatest(F.percentile_approx(_distance(), 0.5, 1000), F.lit(normal_median / 4)) / normal_median).alias("scale")
    )
    return best.drop("volume").join(scale, "grp").checkpoint(), hot


def judge_quality(documents: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """One row per document: doc_id, `COUNTS`, base_failed, distance and kept.

    base_failed marks texts under `MIN_WORDS` words or with more than `MAX_REPEAT_PERCENT` percent
    of words in repeated windows; null and empty texts are among them. Of the rest, `kept` is false
    for those at a squared distance above `max_distance`. A null language or source is a group of
    its own. Repeated rows are judged alike; an empty table gives an empty result.
    """
    return _judged(*_fit(documents), max_distance).select("doc_id", *COUNTS, "base_failed", "distance", "kept")


def _features(stats: DataFrame) -> DataFrame:
    """`stats` (lang, source, `COUNTS`) with base_failed, the row's groups and its `FEATURES`."""
    return stats.select(
        "*", F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words").alias("base_failed"),
        F.to_json(F.struct("lang")).alias("family"), F.to_json(F.struct("lang", "source")).alias("grp"),
        *[F.expr(e).alias(f) for f, (e, _) in FEATURES.items()],
    )


def _fit(documents: DataFrame) -> tuple[DataFrame, DataFrame, dict | None]:
    """The features of every document, and the estimates of their groups with the hot ones."""
    ensure_checkpoint_dir(documents.sparkSession)
    features = _features(text_statistics(documents).checkpoint())
    return features, *robust_estimates(features.where(~F.col("base_failed")))


def _judged(features: DataFrame, estimates: DataFrame, hot: dict | None, max_distance: float) -> DataFrame:
    """`features` with distance and kept."""
    return _with_group(features, estimates, hot).withColumn("distance", _distance() / F.col("scale")).withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= max_distance, F.lit(True))
    )


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The rows of `documents` that `judge_quality` keeps, columns unchanged. Every row is judged by its
    own text, whatever its doc_id; that measures the texts again, but shuffles none that has no need to."""
    _, estimates, hot = _fit(documents)
    rows = _measured(set_aside(documents, "text", "lang", "source"), ["text", "lang", "source", OWN])
    stats = rows.select("text", OWN, F.col("lang").cast("string"), F.col("source").cast("string"), "_counts.*")
    return give_back(_judged(_features(stats), estimates, hot, MAX_DISTANCE).where("kept"), documents)


def run_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return judge_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"))
