"""Personal data in documents, and the words that give it away.

E-mail and IP addresses, card and phone numbers are found by their form.  Removing them
is not always enough: a rare word that stands next to the same address again and again
identifies its owner as well.  How much a word tells is estimated from the whole corpus,
as pointwise mutual information relative to the information in the protected value:

    disclosure(word, value) = log(P(value | word) / P(value)) / -log P(value)

It is 1 if the word never occurs without the value nearby, and 0 if the two are
independent.  Words above ``MAX_DISCLOSURE`` are reported and can be generalised.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import stored, whole_text
from tessera.llm.words import hash_spans, pieces, plain_words
from tessera.session import read_table

#: Kinds found by form, in the order in which spans that start together are listed.
KINDS = ["email", "ip", "card", "phone"]
#: Words on either side of a protected value that may give it away.
CONTEXT_WORDS = 10
#: Fewest times that a word stands near a value before it counts.
MIN_TOGETHER = 3
MAX_DISCLOSURE = 0.95

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

SPAN = "struct<start: int, rank: int, kind: string, end: int>"
NEAR = "struct<value: bigint, word: bigint, start: int, end: int>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses, found from their @ signs so that long runs of letters cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start, domain = at, _DOMAIN.match(text, at + 1)
        while domain and start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            done = domain.end()
            yield start, done
        at = text.find("@", at + 1)


def _is_ip(match: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match.split("."))


def _is_card(match: str) -> bool:
    digits = [int(c) for c in match if c.isdigit()]
    doubled = (2 * d - 9 * (d > 4) for d in digits[-2::-2])
    return 12 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(c.isdigit() for c in match) <= 15


def private_spans(text: str) -> list[tuple[int, int, str, int]]:
    """``(start, rank, kind, end)`` of all personal data in a text, sorted."""
    found = [(a, 0, "email", b) for a, b in _emails(text)]
    for rank, (pattern, fits) in enumerate([(_IP, _is_ip), (_CARD, _is_card), (_PHONE, _is_phone)], 1):
        found += [(m.start(), rank, KINDS[rank], m.end()) for m in pattern.finditer(text) if fits(m[0])]
    return sorted(found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of every row, and the words near each of them as hashes with their places."""
    span = pa.struct({"start": pa.int32(), "rank": pa.int32(), "kind": pa.string(), "end": pa.int32()})
    near = pa.struct({"value": pa.int64(), "word": pa.int64(), "start": pa.int32(), "end": pa.int32()})
    for batch in batches:
        for first, last in pieces(batch["text"]):
            part = batch.slice(first, last - first)
            spans = [private_spans(text) for text in part["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([
                part["row"], part["doc_id"],
                pa.array([[dict(zip(("start", "rank", "kind", "end"), s)) for s in row] for row in spans], pa.list_(span)),
                pa.array(_neighbours(part["text"], spans), pa.list_(near))], ["row", "doc_id", "spans", "near"])


def _neighbours(texts: pa.Array, spans: list[list[tuple]]) -> list[list[tuple]]:
    places = [(row, start, end) for row, found in enumerate(spans) for start, _, _, end in found]
    near: list[list[tuple]] = [[] for _ in spans]
    if not places:
        return near
    words = plain_words(texts)
    hashes = hash_spans(words.data, words.start, words.end).view(np.int64)
    # From characters of a text to bytes of all texts, and back.
    begins = (words.data & 0xC0) != 0x80
    byte_of = np.append(np.flatnonzero(begins), len(words.data))
    char_of = np.append(0, np.cumsum(begins))
    row, start, end = np.array(places).T
    offset = char_of[words.text_offsets[row]]
    start, end = byte_of[offset + start], byte_of[offset + end]
    values = hash_spans(words.data, start, end).view(np.int64)
    low, high = np.searchsorted(words.end, start, side="right"), np.searchsorted(words.start, end)
    private = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(private, low, 1)
    np.add.at(private, high, -1)
    private = np.cumsum(private) > 0
    for i, text in enumerate(row.tolist()):
        value = int(values[i])
        # The value itself goes along, to count how often it occurs.
        near[text].append({"value": value, "word": value, "start": -1, "end": -1})
        a, b = max(low[i] - CONTEXT_WORDS, words.bounds[text]), min(high[i] + CONTEXT_WORDS, words.bounds[text + 1])
        for w in (*range(a, low[i]), *range(high[i], b)):
            if not private[w]:
                near[text].append({"value": value, "word": int(hashes[w]), "start": int(char_of[words.start[w]] - offset[i]),
                                   "end": int(char_of[words.end[w]] - offset[i])})
    return near


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last in pieces(batch["text"]):
            words = plain_words(batch["text"].slice(first, last - first))
            found, count = np.unique(hash_spans(words.data, words.start, words.end).view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(count)], ["word", "count"])


def telling_words(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """``value`` and ``word`` of all pairs above ``MAX_DISCLOSURE``, with ``disclosure``."""
    pairs = rows.select(F.explode("near").alias("near")).groupBy("near.value", "near.word").agg(F.count("*").alias("together"))
    pairs = stored(pairs.where(F.col("together") >= MIN_TOGETHER), "near")
    values = pairs.where("value = word").select("value", F.col("together").alias("occurrences"))
    total = counts.agg(F.sum("count")).first()[0] or 1
    known = counts.join(pairs.select("word").distinct(), "word", "left_semi")
    share = F.least(F.col("together") / F.col("count"), F.lit(1.0))
    information = -F.log(F.col("occurrences") / total)
    pairs = pairs.where("value != word").join(values, "value").join(known, "word")
    return pairs.select("value", "word", (1 + F.log(share) / information).alias("disclosure")).where(F.col("disclosure") > MAX_DISCLOSURE)


def found_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row, sorted by start: personal data by form, and
    the words near it that disclose it, of kind ``word``.

    Starts and ends count characters, the end being the first one after the span.  A null
    text is empty; repeated rows are reported as often as they come, and count each time.
    """
    return _found(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", whole_text().alias("text"))).drop("row")


def _found(texts: DataFrame) -> DataFrame:
    rows = stored(texts.mapInArrow(_scan, f"row long, doc_id {texts.schema['doc_id'].dataType.simpleString()}, spans array<{SPAN}>, near array<{NEAR}>"), "private")
    counts = stored(texts.select("text").mapInArrow(_count_words, "word long, count long").groupBy("word").agg(F.sum("count").alias("count")), "words")
    near = rows.select("row", F.explode("near").alias("near")).select("row", "near.*").where("start >= 0")
    span = F.struct("start", F.lit(len(KINDS)).alias("rank"), F.lit("word").alias("kind"), "end")
    telling = near.join(telling_words(rows, counts), ["value", "word"]).select("row", span.alias("span")).distinct()
    telling = telling.groupBy("row").agg(F.collect_list("span").alias("telling"))
    every = F.array_sort(F.concat("spans", F.coalesce("telling", F.array().cast(f"array<{SPAN}>"))))
    return rows.join(telling, "row", "left").select("row", "doc_id", every.alias("spans"))


def sanitised(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and disclosing words replaced by their kind in brackets."""
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "documents")
    spans = _found(rows.select("row", "doc.doc_id", whole_text("doc.text").alias("text"))).select("row", "spans")
    text = F.col("doc.text")

    def replace(done: Column, span: Column) -> Column:
        # Of spans that overlap, the first is replaced.
        kept = F.concat(done["text"], F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit("["), span["kind"], F.lit("]"))
        return F.when(span["start"] < done["at"], done).otherwise(F.struct(span["end"].alias("at"), kept.alias("text")))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    clean = F.aggregate("spans", start, replace, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    return rows.join(spans, "row").select(F.col("doc").withField("text", clean).alias("doc")).select("doc.*")


def _is(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def private_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: how much of each kind, a digest of it, and all spans."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    by_form = F.filter("spans", lambda s: s["kind"] != "word")
    return found_spans(read_table(spark, folder, "documents")).select(
        "doc_id", *(F.size(F.filter("spans", _is(kind))).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(by_form), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
