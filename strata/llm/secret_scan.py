"""Secret scanning through a trigram index.

Each rule is a regular expression. `trigrams.trigram_query` derives which trigrams a text must hold
to match it. Every piece of a partition (whole documents, a few megabytes) gets an inverted index
from those trigrams to its documents; a rule's query intersects and joins the postings, and its
regex runs only over the documents that remain. Rules without a mandatory trigram read every text.
The work is one pass over the texts without a shuffle, and memory follows the piece.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.own_columns import give_back, set_aside
from strata.llm.trigrams import Query, trigram_query, trigrams_of
from strata.llm.words import LOWER, pieces


class Rule(NamedTuple):
    """A kind of secret: its regex, and which matches count. A match that doesn't is dropped."""

    kind: str
    pattern: str
    holds: Callable[[re.Match], bool] = lambda match: True


ASSIGN = r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: The kinds whose counts and digest are reported.
BASE_RULES = [
    Rule("assign", ASSIGN, lambda m: len(m[1]) >= 12),
    Rule("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    Rule("hex", "[0-9a-f]{16,}"),
]

#: Public formats of further credentials.
MORE_RULES = [
    Rule("private_key", "-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", "AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
]

SPANS = "array<struct<kind string, start long, end long>>"


class TrigramIndex:
    """Postings of the wanted trigrams over the documents of one piece."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray):
        self.documents = len(offsets) - 1
        low = LOWER[data].astype(np.uint32)
        codes = low[:-2] | low[1:-1] << 8 | low[2:] << 16 if len(low) > 2 else low[:0]
        lookup = np.zeros(1 << 24, dtype=bool)
        lookup[wanted] = True
        at = np.flatnonzero(lookup[codes])
        document = np.searchsorted(offsets, at, side="right") - 1
        inside = at + 2 < offsets[document + 1]
        codes, document = codes[at[inside]], document[inside]
        self.postings = {int(t): np.unique(document[codes == t]) for t in np.unique(codes)}

    def search(self, query: Query) -> np.ndarray:
        """The documents that hold what `query` asks for, in order."""
        if query is True:
            return np.arange(self.documents)
        if isinstance(query, int):
            return self.postings.get(query, np.zeros(0, dtype=np.int64))
        kind, parts = query
        found = self.search(parts[0])
        for part in parts[1:]:
            found = (np.intersect1d if kind == "and" else np.union1d)(found, self.search(part))
        return found


def find_secrets(documents: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """`documents` with a column `secrets`: the spans of each rule's leftmost non-overlapping matches
    in the whole text, in code points with the end exclusive, by start, then in the order of `rules`.

    Null and empty texts have no spans. All other columns stay as they are; an own column named
    `secrets` is replaced. Repeated rows each get their spans.
    """
    rules = [*BASE_RULES, *MORE_RULES] if rules is None else rules
    queries = [trigram_query(rule.pattern) for rule in rules]
    wanted = np.array(sorted(set().union(*map(trigrams_of, queries))), dtype=np.int64)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [re.compile(rule.pattern) for rule in rules]
        for batch in batches:
            for rows, data, offsets in pieces(batch, "text"):
                index = TrigramIndex(data, offsets, wanted)
                text, found = rows.column("text"), [[] for _ in range(rows.num_rows)]
                for k, (rule, query) in enumerate(zip(rules, queries)):
                    for row in index.search(query).tolist():
                        for match in compiled[k].finditer(text[row].as_py() or ""):
                            if rule.holds(match):
                                found[row].append((match.start(), k, match.end()))
                spans = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(x)] for x in found]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(spans, SPAN_TYPE)], [*rows.schema.names, "secrets"])

    documents = documents.drop("secrets")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(scan, f"{schema}, secrets {SPANS}")


SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def redact_secrets(documents: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """`documents` with every secret in `text` replaced by `mark` and `n_chars` brought up to date;
    overlapping secrets are replaced as one. Other columns stay, whatever their names."""

    def between(start: F.Column, end: F.Column | None = None) -> F.Column:
        return F.substring("text", (start + 1).cast("int"), F.length("text") if end is None else (end - start).cast("int"))

    def replace(done: F.Column, span: F.Column) -> F.Column:
        kept = F.when(span["start"] >= done["last"], F.concat(done["kept"], between(done["last"], span["start"]), F.lit(mark)))
        return F.struct(kept.otherwise(done["kept"]).alias("kept"), F.greatest(done["last"], span["end"]).alias("last"))

    # Cut by Spark itself: a second Python step would need a second worker beside each task's first.
    start = F.struct(F.lit("").alias("kept"), F.lit(0).cast("long").alias("last"))
    cut = F.aggregate("secrets", start, replace, lambda done: F.concat(done["kept"], between(done["last"])))
    found = find_secrets(set_aside(documents, "text"))
    return give_back(found.withColumn("text", F.when(F.size("secrets") > 0, cut).otherwise(F.col("text"))), documents, new_text=True)


def span_text(spans: F.Column) -> F.Column:
    """`kind:start:end` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document the counts and a digest of its base kinds, and all spans."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")).drop("text")
    kinds = [rule.kind for rule in BASE_RULES]
    base = F.filter("secrets", lambda s: s["kind"].isin(kinds))
    counts = [F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(span_text(base), 256).alias("base_sha256"), span_text(F.col("secrets")).alias("spans"))
