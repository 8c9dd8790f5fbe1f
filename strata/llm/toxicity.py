"""Toxicity scores from confirmed toxic examples and unlabelled text.

A linear classifier is trained by non-negative positive-unlabelled learning: the unlabelled texts
stand for the negatives, the share of toxic ones among them is taken out of their risk by the class
prior, and where that estimate of the negative risk falls below zero the step goes the other way, so
that the model can't fit the unlabelled texts away. Texts are described by which hashed words and
word beginnings they hold. Training uses a bounded sample; scoring reads every whole text once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import LOWER, documents_of, hash_spans, mix, pieces, split_words

#: Most toxic and unlabelled texts that training reads, each the first by a hash of the id.
MOST_TOXIC = 4000
MOST_UNLABELLED = 12000

FEATURE_BITS = 20
BEGINNINGS = (5, 6, 7, 8)
MOST_FEATURES = 4000
MIN_TEXTS = 4
#: Standard errors by which a feature's shares among toxic and unlabelled texts must differ.
MIN_GAIN = 2.5
#: Weight of the squared weights in the risk.
DECAY = 5e-5
EPOCHS = 400
THRESHOLD = 0.3


class Model(NamedTuple):
    weights: np.ndarray
    bias: float


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(document, feature) of every word and word beginning of a piece, with repeats."""
    low = LOWER[data]
    words = split_words(low, offsets)
    document = documents_of(np.diff(words.first))
    spans = [words.end] + [np.minimum(words.start + n, words.end) for n in BEGINNINGS]
    hashes = [mix(hash_spans(low, words.start, end) + np.uint64(k)) for k, end in enumerate(spans)]
    return np.tile(document, len(spans)), (np.concatenate(hashes) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def distinct_pairs(document: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(document << FEATURE_BITS | feature)
    pairs = pairs[np.concatenate([[True], pairs[1:] != pairs[:-1]])] if len(pairs) else pairs
    return pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> Model:
    """Minimise the non-negative risk over texts given as arrays of their distinct features."""
    size = 1 << FEATURE_BITS
    if not toxic or not unlabelled:
        return Model(np.zeros(size), -20.0)
    positive = np.bincount(np.concatenate(toxic), minlength=size)
    other = np.bincount(np.concatenate(unlabelled), minlength=size)
    p, u = (positive + 0.5) / (len(toxic) + 1), (other + 0.5) / (len(unlabelled) + 1)
    gain = np.where(positive + other >= MIN_TEXTS, np.abs(p - u) / np.sqrt(p / len(toxic) + u / len(unlabelled)), 0)
    chosen = np.argsort(-gain, kind="stable")[:MOST_FEATURES]
    chosen = chosen[gain[chosen] > MIN_GAIN]
    place = np.full(size, -1)
    place[chosen] = np.arange(len(chosen))

    texts = [x[place[x] >= 0] for x in [*toxic, *unlabelled]]
    row = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
    column = place[np.concatenate(texts)]
    is_toxic = np.arange(len(texts)) < len(toxic)
    w, b = np.zeros(len(chosen) + 1), np.log(prior / (1 - prior))
    w[-1] = b
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for epoch in range(1, EPOCHS + 1):
        score = 1 / (1 + np.exp(-np.clip(np.bincount(row, w[column], len(texts)) + w[-1], -30, 30)))
        loss = -np.log(1 - score + 1e-12)  # of calling a text clean's opposite
        negative_risk = loss[~is_toxic].mean() - prior * loss[is_toxic].mean()
        toxic_part = np.where(is_toxic, prior * (score - 1) / len(toxic), 0)
        clean_part = np.where(is_toxic, -prior * score / len(toxic), score / len(unlabelled))
        slope = toxic_part + clean_part if negative_risk >= 0 else -clean_part
        gradient = np.append(np.bincount(column, slope[row], len(chosen)), slope.sum()) + DECAY * np.append(w[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        w -= 0.05 * (mean / (1 - 0.9**epoch)) / (np.sqrt(square / (1 - 0.99**epoch)) + 1e-8)
    weights = np.zeros(size)
    weights[chosen] = w[:-1]
    return Model(weights, float(w[-1]))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training, to measure accuracy on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def train(documents: DataFrame, labels: DataFrame) -> Model:
    """Fit on documents whose label isn't held out; the prior is the toxic share of those labels."""
    usable = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
    total = usable.agg(F.count(F.lit(1)).alias("n"), F.sum((F.col("toxic") == 1).cast("long")).alias("toxic")).first()
    if not total["toxic"]:
        return fit([], [], 0.5)
    order = F.xxhash64("doc_id"), F.col("doc_id")
    toxic = usable.where("toxic = 1").select("doc_id").distinct().orderBy(*order).limit(MOST_TOXIC).withColumn("is_toxic", F.lit(True))
    others = documents.where(~held_out(F.col("doc_id"))).select("doc_id").orderBy(*order).limit(MOST_UNLABELLED)
    sample = toxic.unionByName(others.withColumn("is_toxic", F.lit(False)))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in pieces(batch, "text"):
                document, feature = distinct_pairs(*text_features(data, offsets))
                edges = np.searchsorted(document, np.arange(len(offsets)))
                own = [feature[a:b].astype("<i4").tobytes() for a, b in zip(edges[:-1], edges[1:])]
                yield pa.RecordBatch.from_arrays([rows.column("is_toxic"), pa.array(own, pa.binary())], ["is_toxic", "features"])

    # The sample has at most MOST_TOXIC + MOST_UNLABELLED ids.
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("is_toxic", "text")
    found = texts.mapInArrow(describe, "is_toxic boolean, features binary").toArrow()
    mask = found.column("is_toxic").to_numpy(zero_copy_only=False)
    features = [np.frombuffer(x.as_py(), dtype="<i4").astype(np.int64) for x in found.column("features")]
    prior = min(max(total["toxic"] / total["n"], 0.001), 0.9)
    return fit([x for x, m in zip(features, mask) if m], [x for x, m in zip(features, mask) if not m], prior)


def score_toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """doc_id and score, from 0 to 1, of every row's whole text. Null and empty texts get the score
    of a text without any known word; repeated rows are scored alike."""
    at = np.flatnonzero(model.weights)
    known, bias = (at, model.weights[at]), model.bias

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << FEATURE_BITS)
        weights[known[0]] = known[1]
        for batch in batches:
            for rows, data, offsets in pieces(batch, "text"):
                document, feature = text_features(data, offsets)
                telling = weights[feature] != 0
                document, feature = distinct_pairs(document[telling], feature[telling])
                logit = np.bincount(document, weights[feature], rows.num_rows) + bias
                scores = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def run_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity score of every document, from a model trained on the labels that aren't held out."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = train(documents, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
