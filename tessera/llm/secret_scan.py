"""Secrets in documents, with parts of one credential linked across a passage.

Some strings are secrets by themselves: an assigned password or token, an access key id,
a long hexadecimal key.  Others are weak evidence.  A bare 40-character string may be a
secret key or just data, and an address is mostly harmless.  They are reported only when
the parts that complete a credential stand within ``SCOPE`` characters: a bare key next
to an access key id, an address next to an access key id or an assigned secret.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import stored, whole_text
from tessera.session import read_table

#: Strong evidence, then weak.  Spans that start together are listed in this order.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "key": r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]*[A-Z])(?=[A-Za-z0-9+/]*[a-z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])",
    "endpoint": r"""(?:https?|s3|jdbc:[a-z]+|postgresql|mysql|redis|mongodb)://[^\x20\x09-\x0D"'<>]+""",
}
STRONG = ["assign", "access", "hex"]
#: What completes each kind of weak evidence.
COMPLETED_BY = {"key": ["access"], "endpoint": ["access", "assign"]}
#: Fewest characters of an assigned secret.
MIN_ASSIGNED = 6
#: Characters between the starts of two parts of a credential, at most.
SCOPE = 400
#: Matches whose places are summed up together.
BLOCK = 256

SPAN = "struct<start: int, rank: int, kind: string, end: int>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """What ``use`` makes of a value that is worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _starts(lengths: Column, first: Column) -> Column:
    """Where each of some adjoining parts starts, the first one at ``first``."""
    starts = F.aggregate(lengths, F.array(first).cast("array<int>"), lambda done, x: F.array_append(done, F.element_at(done, -1) + x))
    return F.slice(starts, 1, F.size(lengths))


def _starts_in_blocks(lengths: Column) -> Column:
    """``_starts`` from 0 within blocks, because every sum copies those before it."""
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / BLOCK).cast("int")),
                         lambda i: F.slice(lengths, i * BLOCK + 1, BLOCK))
    totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda done, x: done + x))
    return F.flatten(F.zip_with(blocks, _starts(totals, F.lit(0)), _starts))


def _spans(kind: str, text: Column, matches: Column) -> Column:
    """Where the matches of a pattern are: the text between them gives their distances."""
    gaps = F.transform(F.slice(F.split(text, PATTERNS[kind], -1), 1, F.size(matches)), F.length)
    parts = F.zip_with(matches, gaps, lambda match, gap: F.struct(match.alias("match"), gap.alias("gap")))

    def span(part: Column, start: Column) -> Column:
        start, match = start + part["gap"], part["match"]
        span = F.struct(start.alias("start"), F.lit(list(PATTERNS).index(kind)).alias("rank"), F.lit(kind).alias("kind"),
                        (start + F.length(match)).alias("end"))
        if kind == "assign":
            return F.when(F.length(F.regexp_extract(match, PATTERNS[kind], 1)) >= MIN_ASSIGNED, span)
        return span

    def placed(parts: Column) -> Column:
        lengths = F.transform(parts, lambda part: part["gap"] + F.length(part["match"]))
        return F.zip_with(parts, _once(lengths, _starts_in_blocks), span)

    found = F.filter(_once(parts, placed), lambda s: s.isNotNull()).cast(f"array<{SPAN}>")
    return F.when(F.size(matches) > 0, found).otherwise(F.array().cast(f"array<{SPAN}>"))


def found_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row, sorted by start: all strong evidence, and weak
    evidence that is completed nearby.

    Starts and ends count characters, the end being the first one after the span.  A null
    text is empty; repeated rows are reported as often as they come.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", whole_text().alias("text"))
    rows = rows.select("*", *(F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(k) for k, p in PATTERNS.items()))
    spans = {k: _spans(k, F.col("text"), F.col(k)) for k in PATTERNS}
    rows = stored(rows.select("row", "doc_id", F.concat(*(spans[k] for k in STRONG)).alias("strong"),
                              F.concat(*(spans[k] for k in COMPLETED_BY)).alias("weak")), "secrets")
    completed = completed_spans(rows).groupBy("row").agg(F.collect_list("span").alias("completed"))
    every = F.array_sort(F.concat("strong", F.coalesce("completed", F.array().cast(f"array<{SPAN}>"))))
    return rows.join(completed, "row", "left").select("doc_id", every.alias("spans"))


def completed_spans(rows: DataFrame) -> DataFrame:
    """``row`` and ``span`` of weak evidence with a completing part in its scope.

    An interval join on pieces of ``SCOPE`` characters.  Of a piece, only the first and the
    last part of each kind can decide, so many parts in one place don't multiply.
    """
    piece = F.floor(F.col("span.start") / SCOPE)
    strong = rows.where("size(weak) > 0").select("row", F.explode("strong").alias("span"))
    strong = strong.groupBy("row", F.col("span.kind").alias("by"), piece.alias("piece")).agg(
        F.min("span.start").alias("first"), F.max("span.start").alias("last"))
    needs = F.create_map(*(F.lit(x) for kind, by in COMPLETED_BY.items() for x in (kind, by)))
    weak = rows.where("size(strong) > 0").select("row", F.explode("weak").alias("span")).select(
        "row", "span", F.explode(needs[F.col("span.kind")]).alias("by")).select(
        "row", "span", "by", F.explode(F.array(piece - 1, piece, piece + 1)).alias("piece"))
    near = (F.col("first") <= F.col("span.start") + SCOPE) & (F.col("last") >= F.col("span.start") - SCOPE)
    return weak.join(strong, ["row", "by", "piece"]).where(near).select("row", "span").distinct()


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _is(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def secret_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many of each strong kind, a digest of those, and all spans."""
    strong = F.filter("spans", lambda s: s["kind"].isin(STRONG))
    return found_spans(read_table(spark, folder, "documents")).select(
        "doc_id", *(F.size(F.filter("spans", _is(kind))).cast("long").alias(f"n_{kind}") for kind in STRONG),
        F.sha2(listed(strong), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
