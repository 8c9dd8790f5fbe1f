"""Personal data in text, found by fixed formats and by the contexts those teach.

Matches of the fixed formats (e-mail and IP addresses, payment cards, phone numbers) are the seeds.
The words around them become patterns, and patterns and the identifiers seen in them form a graph.
Scores pass back and forth over it: a pattern is as good as the identifiers it introduces, an
identifier as good as its best pattern. Good patterns then mark looser formats, such as a phone
number without its country code, that the fixed formats miss.

Everything is Spark SQL expressions, joins and aggregations. Texts are read once; what follows works
on the short spans found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.workspace import ensure_checkpoint_dir

KINDS = ["email", "ip", "card", "phone"]

# Possessive repeats and fixed starting points keep each scan linear in the text; they match what the
# plain forms match. \G lets a match begin where the last one ended.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?+[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Looser formats, from the start of a word on: anything around an @, groups of hex digits between
#: colons, and digits with separators.
LOOSE = r"(?<!\S)(?:[^\s@]++@[^\s@]++|[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){3,7}+|\(?[0-9](?:[\x20().-]{0,2}+[0-9])++)"
AT_MOST_255 = r"0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})"

#: One and two words at the start of a text; those before an identifier are found from its end.
ONE_WORD = r"^\s*+(\S++)"
TWO_WORDS = r"^\s*+(\S++\s++\S++)"
ROUNDS = 3
#: Different seeds that a pattern needs, and the score from which patterns and identifiers count.
MIN_SEEDS = 3
MIN_SCORE = 0.7


def patterns_around(before: Column, after: Column) -> Column:
    """The patterns that a place in a text offers, with `_` for the place itself: the two words before it,
    the word before it, the word after it, and the last two together. Single words need a letter."""
    back = F.reverse(before)
    two, one = (F.lower(F.reverse(F.regexp_extract(back, words, 1))) for words in (TWO_WORDS, ONE_WORD))
    following = F.lower(F.regexp_extract(after, ONE_WORD, 1))
    ahead, behind = one.rlike(r"\p{L}"), following.rlike(r"\p{L}")
    return F.array_compact(F.array(
        F.when(two != "", F.concat(F.regexp_replace(two, r"\s+", " "), F.lit(" _"))), F.when(ahead, F.concat(one, F.lit(" _"))),
        F.when(behind, F.concat(F.lit("_ "), following)), F.when(ahead & behind, F.concat_ws(" _ ", one, following)),
    ))


def matches(text: Column, pattern: str) -> Column:
    """(start, end, value, patterns) of each match of `pattern`, in code points with the end exclusive;
    words of the matches next to it are not part of a match's patterns."""
    values, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    paired = F.arrays_zip(values.alias("value"), F.slice(gaps, 1, F.size(values)).alias("gap"), F.slice(gaps, 2, F.size(values)).alias("after"))
    none = F.array().cast("array<struct<start:int,end:int,value:string,patterns:array<string>>>")

    def place(done: Column, item: Column) -> Column:
        start = done["at"] + F.length(item["gap"])
        end = start + F.length(item["value"])
        found = F.struct(start.alias("start"), end.alias("end"), item["value"].alias("value"), patterns_around(item["gap"], item["after"]).alias("patterns"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(found)).alias("found"))

    return F.aggregate(paired, F.struct(F.lit(0).alias("at"), none.alias("found")), place, lambda done: done["found"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _with_kind(match: Column, kind: Column) -> Column:
    return F.struct(match["start"].alias("start"), kind.alias("kind"), *[match[c].alias(c) for c in ("end", "value", "patterns")])


def _all_of_kind(found: Column, kind: int) -> Column:
    return F.transform(found, lambda m: _with_kind(m, F.lit(kind)))


def base_matches(text: Column) -> Column:
    """The matches of the fixed formats, each with the number of its kind in `KINDS`."""
    none = F.array().cast("array<struct<start:int,end:int,value:string,patterns:array<string>>>")
    has_digit = text.rlike("[0-9]")
    email = F.when(F.contains(text, F.lit("@")), matches(text, EMAIL)).otherwise(none)
    ip = F.when(has_digit, F.filter(matches(text, IP), lambda m: m["value"].rlike(rf"^{AT_MOST_255}(?:\.{AT_MOST_255}){{3}}$"))).otherwise(none)
    card = F.when(has_digit, F.filter(
        matches(text, CARD), lambda m: F.length(_digits(m["value"])).between(14, 19) & F.call_function("luhn_check", _digits(m["value"]))
    )).otherwise(none)
    phone = F.when(F.contains(text, F.lit("+")), F.filter(matches(text, PHONE), lambda m: F.length(_digits(m["value"])).between(10, 15))).otherwise(none)
    found = [_all_of_kind(found, k) for k, found in enumerate([email, ip, card, phone])]
    return F.array_sort(F.concat(*found))


def loose_matches(text: Column) -> Column:
    """The matches of `LOOSE`, each with the kind that it looks like. Long numbers are cards only if their
    check digit is right, whatever stands around them."""
    digits = lambda m: F.length(_digits(m["value"]))
    kind = lambda m: (
        F.when(F.contains(m["value"], F.lit("@")), 0).when(F.contains(m["value"], F.lit(":")), 1)
        .when(digits(m).between(12, 19) & F.call_function("luhn_check", _digits(m["value"])), 2).when(digits(m).between(7, 11), 3)
    )
    found = F.filter(F.transform(matches(text, LOOSE), lambda m: _with_kind(m, kind(m))), lambda m: m["kind"].isNotNull())
    return F.when(text.rlike("[0-9@]"), found).otherwise(
        F.array().cast("array<struct<start:int,kind:int,end:int,value:string,patterns:array<string>>>")
    )


def good_patterns(mentions: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(kind, pattern) of the contexts that reliably introduce identifiers.

    `mentions` has kind, pattern, value and seed. Seeds score 1. In each round a pattern's score is
    the mean score of its different identifiers, nothing below `MIN_SEEDS` seeds or identifiers found
    before, and an identifier's is that of its best pattern.
    """
    edges = mentions.groupBy("kind", "pattern", "value").agg(F.max(F.col("seed").cast("double")).alias("seed")).checkpoint()
    scored = edges.withColumn("score", F.col("seed"))
    patterns = None
    for _ in range(rounds):
        patterns = scored.groupBy("kind", "pattern").agg(
            F.avg("score").alias("pattern_score"), F.sum((F.col("score") >= MIN_SCORE).cast("long")).alias("good")
        ).where(F.col("good") >= MIN_SEEDS).drop("good").checkpoint()
        best = edges.join(patterns, ["kind", "pattern"]).groupBy("kind", "value").agg(F.max("pattern_score").alias("best"))
        scored = edges.join(best, ["kind", "value"], "left").withColumn("score", F.greatest("seed", F.coalesce("best", F.lit(0.0)))).drop("best")
    return patterns.where(F.col("pattern_score") >= MIN_SCORE).select("kind", "pattern")


def find_personal_data(documents: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """doc_id, base and learned of every row: arrays of (start, kind, end) spans in the whole text.

    `base` holds the fixed formats' leftmost non-overlapping matches per kind, `learned` further spans
    that overlap none of them. Null and empty texts have neither. Every row has its own spans, also where
    doc_id is repeated or null. Extra columns are ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    clear = lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"]))
    found = documents.select(F.col("doc_id").cast("long"), base_matches(text).alias("base"), loose_matches(text).alias("loose"))
    # The checkpoint keeps the numbers, which tell rows apart.
    found = found.withColumn("loose", F.filter("loose", clear)).withColumn("row", F.monotonically_increasing_id()).checkpoint()

    def mentions(column: str) -> DataFrame:
        rows = found.select("row", F.explode(column).alias("m")).select("row", "m.*")
        return rows.withColumn("pattern", F.explode("patterns")).drop("patterns")

    loose = mentions("loose")
    seen = mentions("base").withColumn("seed", F.lit(True)).unionByName(loose.withColumn("seed", F.lit(False)))
    learned = loose.join(good_patterns(seen, rounds), ["kind", "pattern"]).groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct("start", "kind", "end"))).alias("learned")
    )
    spans = F.transform("base", lambda m: F.struct(m["start"].alias("start"), m["kind"].alias("kind"), m["end"].alias("end")))
    return found.select("row", "doc_id", spans.alias("base")).join(learned, "row", "left").drop("row").withColumn(
        "learned", F.coalesce("learned", F.array().cast("array<struct<start:int,kind:int,end:int>>"))
    )


def span_text(spans: Column) -> Column:
    """`kind:start:end` of each span, comma-joined."""
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def run_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document the counts and a digest of the fixed formats' matches, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    counts = [F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select(
        "doc_id", *counts, F.sha2(span_text(F.col("base")), 256).alias("base_sha256"),
        span_text(F.array_sort(F.concat("base", "learned"))).alias("spans"),
    )
