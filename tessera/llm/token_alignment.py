"""Which tokens of two tokenizers stand for the same bytes.

Both tokenizers cut a text's bytes into intervals.  All intervals are sorted by start, and
the running maximum of their ends is taken: where a start reaches it, both tokenizers have
just ended a token, and a new group begins.  Within a group, tokens that overlap are linked.

Neither vocabulary has a token that goes on with a space after another character.  So a
text falls into parts at its single spaces, and equal parts always get equal tokens: every
task encodes and aligns the different parts of a batch once.  How often two ids are linked
in the whole corpus is summed over the batches; each batch then gets back the counts of its
own id pairs only.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tessera.llm.tables import stored, whole_text
from tessera.llm.words import pieces
from tessera.session import read_table

#: Bytes of text whose different parts are aligned together; a longer text is alone.
BATCH_BYTES = 8 << 20
#: Different parts that are given to a tokenizer as one text.
JOINED_PARTS = 1000
#: A space between two other characters that aren't white space.
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")

DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
#: A row has either a document with the numbers of its parts, or what the parts of a batch are linked by.
BATCH_SCHEMA = f"batch string, {DOCUMENT}, parts array<int>, a array<int>, b array<int>, n array<long>, links array<int>, sizes array<int>"


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable Latin-1
    characters for themselves, then characters from 256 on for the other bytes in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Tokens of both vocabularies for parts of texts, and how they line up."""

    def __init__(self, byte_level: str, piece_level: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a, self.b = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=piece_level)
        self.a.encode_special_tokens = True
        codes = byte_of_character()
        self.a_bytes = [bytes(codes[c] for c in self.a.id_to_token(i)) for i in range(self.a.get_vocab_size())]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in ((i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size()))]
        if any(re.search(r"\S ", token.decode(errors="replace")) for token in self.a_bytes + self.b_bytes):
            raise ValueError("a token continues with a space after another character")
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in v], np.int64) for v in (self.a_bytes, self.b_bytes))

    def encode_a(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = lambda text: self.a.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids
        return encode_parts(parts, encode, self.a_bytes, self.a_sizes)

    def encode_b(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return encode_parts(parts, self.b.encode, self.b_bytes, self.b_sizes)


def encode_parts(parts: list[str], encode: Callable[[str], list[int]], token_bytes: list[bytes], token_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all parts in a row, each part after a space, and how many each part has; none
    where the tokens don't spell the part.

    Parts without white space at their ends are encoded many at a time.
    """
    ids, counts = [np.zeros(0, np.int64)], np.zeros(len(parts), np.int64)
    joined = [i for i, part in enumerate(parts) if not (part[0].isspace() or part[-1].isspace())]
    runs = [joined[i : i + JOINED_PARTS] for i in range(0, len(joined), JOINED_PARTS)]
    runs += [[i] for i in sorted(set(range(len(parts))).difference(joined))]
    order = []
    while runs:
        run = runs.pop()
        text = " ".join([parts[i] for i in run])
        found = encode(text)
        if b"".join([token_bytes[i] for i in found]) == b" " + text.encode():
            found = np.array(found, np.int64)
            ends = np.cumsum([len(parts[i].encode()) + 1 for i in run])
            counts[run] = np.diff(np.searchsorted(np.cumsum(token_sizes[found]), ends) + 1, prepend=0)
            ids.append(found)
            order += run
        elif len(run) > 1:
            runs += [run[: len(run) // 2], run[len(run) // 2 :]]
    # From the order of encoding to the order of the parts.
    ids, order = np.concatenate(ids), np.array(order, np.int64)
    start = np.zeros(len(parts), np.int64)
    start[order] = np.cumsum(counts[order]) - counts[order]
    return ids[np.arange(len(ids)) + np.repeat(start - (np.cumsum(counts) - counts), counts)], counts


@cache
def _aligner(byte_level: str, piece_level: str) -> Aligner:
    return Aligner(byte_level, piece_level)


def coalesce(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every A and of every B token, given how many bytes each covers."""
    a_end, b_end = np.cumsum(a_sizes), np.cumsum(b_sizes)
    start, end = np.concatenate([a_end - a_sizes, b_end - b_sizes]), np.concatenate([a_end, b_end])
    order = np.lexsort((end, start))
    reached = np.maximum.accumulate(end[order])
    breaks = np.ones(len(order), bool)
    breaks[1:] = start[order][1:] >= reached[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(breaks) - 1
    return group[: len(a_sizes)], group[len(a_sizes) :]


def overlaps(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of an A and a B token with a common byte, as positions, in A's order."""
    a_end, b_end = np.cumsum(a_sizes), np.cumsum(b_sizes)
    first = np.searchsorted(b_end, a_end - a_sizes, side="right")
    last = np.searchsorted(b_end - b_sizes, a_end, side="left")
    count = last - first
    a = np.repeat(np.arange(len(a_sizes)), count)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(count) - count - first, count)


def _align_batches(batches: Iterator[pa.RecordBatch], byte_level: str, piece_level: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last in pieces(batch["text"], BATCH_BYTES):
            yield _align(batch["doc_id"].slice(first, last - first), batch["text"].slice(first, last - first).to_pylist(),
                         _aligner(byte_level, piece_level))


def _align(doc_ids: pa.Array, texts: list[str], aligner: Aligner) -> pa.RecordBatch:
    number: dict[str, int] = {}
    parts = [[number.setdefault(part, len(number)) for part in SINGLE_SPACE.split(text)] if text else [] for text in texts]
    (a, a_counts), (b, b_counts) = aligner.encode_a(list(number)), aligner.encode_b(list(number))
    spelled = (a_counts > 0) & (b_counts > 0)
    a, b = a[np.repeat(spelled, a_counts)], b[np.repeat(spelled, b_counts)]
    a_counts, b_counts = a_counts * spelled, b_counts * spelled
    a_bounds = np.append(0, np.cumsum(a_counts))
    a_group, b_group = coalesce(aligner.a_sizes[a], aligner.b_sizes[b])
    groups = int(a_group[-1]) + 1 if len(a) else 0
    a_cuts, b_cuts = (np.searchsorted(g, np.arange(groups + 1)).tolist() for g in (a_group, b_group))
    a_text, b_text = list(map(str, a.tolist())), list(map(str, b.tolist()))
    written = [",".join(a_text[i:j]) + "|" + ",".join(b_text[k:m]) for i, j, k, m in zip(a_cuts, a_cuts[1:], b_cuts, b_cuts[1:])]
    # A part's groups are those of its tokens: both tokenizers end with the part.
    group_bounds = np.append(a_group, groups)[a_bounds]
    part_text = [";".join(written[i:j]) for i, j in zip(group_bounds.tolist(), group_bounds[1:].tolist())]

    a_at, b_at = overlaps(aligner.a_sizes[a], aligner.b_sizes[b])
    pairs, links = np.unique(a[a_at] << 32 | b[b_at], return_inverse=True)
    link_sizes = np.diff(np.searchsorted(a_at, a_bounds))

    # A text with one part that isn't spelled by its tokens has no tokens at all.
    parts = [p if spelled[p].all() else p[:0] for p in (np.array(p, np.int64) for p in parts)]
    counts = np.stack([a_counts, b_counts, np.diff(group_bounds), link_sizes], 1)
    totals = np.array([counts[p].sum(0) if len(p) else np.zeros(4, np.int64) for p in parts], np.int64).reshape(-1, 4)
    digests = [hashlib.sha256(";".join([part_text[i] for i in p]).encode()).hexdigest() if len(p) else "" for p in parts]
    occurrences = np.bincount(np.concatenate([*parts, np.zeros(0, np.int64)]), minlength=len(number))
    n = np.bincount(links, np.repeat(occurrences, link_sizes), minlength=len(pairs)).astype(np.int64)

    none = pa.nulls(len(texts), pa.list_(pa.int32()))
    documents = [doc_ids, *(pa.array(column) for column in totals.T.copy()), pa.array(digests, pa.string()),
                 pa.array(parts, pa.list_(pa.int32())), none, none, pa.nulls(len(texts), pa.list_(pa.int64())), none, none]
    shared = [None] * 7 + [pairs >> 32, pairs & 0xFFFFFFFF, n, links, link_sizes]
    names = [field.split()[0] for field in BATCH_SCHEMA.split(", ")]
    columns = [pa.concat_arrays([column, pa.array([value], column.type)]) for column, value in zip(documents, shared)]
    return pa.RecordBatch.from_arrays([pa.array([uuid.uuid4().hex] * len(columns[0]), pa.string()), *columns], names)


def align(docs: DataFrame, byte_level: str, piece_level: str) -> DataFrame:
    """Align the tokens of A (``byte_level``, a tokenizer file) and B (``piece_level``, a
    sentencepiece model) in every text, after a leading space.

    Returns for each row ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of groups and
    of links, ``n_best`` (links whose id pair is the most frequent one of its B id, ties
    included), ``count_sum`` (over the links, how often their id pair is linked in all texts)
    and ``groups_sha256`` of the groups written as ``a1,a2|b1;a3|b2``.

    Null and empty texts, and texts that the tokens of either don't spell byte for byte, have
    no tokens: all numbers are 0 and the digest is empty.  Repeated rows count each time.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    aligned = stored(rows.mapInArrow(partial(_align_batches, byte_level=byte_level, piece_level=piece_level), BATCH_SCHEMA), "aligned-tokens")
    shared = aligned.where("sizes is not null")
    pairs = id_pairs(shared)
    totals = stored(pairs.groupBy("a", "b").agg(F.sum("n").alias("count")), "token-links")
    best = totals.groupBy("b").agg(F.max("count").alias("most"))
    known = totals.join(best, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))
    counts = pairs.join(known, ["a", "b"]).groupBy("batch").agg(F.array_sort(F.collect_list(F.struct("pair", "count", "best"))).alias("pairs"))
    shared = shared.select("batch", "links", "sizes").join(counts, "batch", "left").select(
        "batch", "links", "sizes", F.col("pairs.count").alias("count"), F.col("pairs.best").alias("best"))
    documents = aligned.where("sizes is null").select(F.col("batch").alias("batch"), *(field.split()[0] for field in DOCUMENT.split(", ")), "parts")
    return documents.groupBy("batch").cogroup(shared.groupBy("batch")).applyInArrow(_weigh, f"{DOCUMENT}, n_best long, count_sum long").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def id_pairs(shared: DataFrame) -> DataFrame:
    """One row ``batch``, ``pair`` (its number there), ``a``, ``b``, ``n`` for each id pair of a batch."""
    return shared.select("batch", F.posexplode(F.arrays_zip("a", "b", "n")).alias("pair", "ids")).select("batch", "pair", "ids.*")


def _weigh(documents: pa.Table, shared: pa.Table) -> pa.Table:
    """Sum the counts of one batch's id pairs over the links of its documents."""
    links, sizes, count, best = (shared[name].combine_chunks().flatten().to_numpy(zero_copy_only=False) for name in ("links", "sizes", "count", "best"))
    bounds = np.append(0, np.cumsum(sizes))
    sums = [np.diff(np.append(0, np.cumsum(x[links].astype(np.int64)))[bounds]) if len(links) else np.zeros(len(sizes), np.int64) for x in (best, count)]
    parts = documents["parts"].combine_chunks()
    parts = parts.combine_chunks() if isinstance(parts, pa.ChunkedArray) else parts
    ends = np.append(0, np.cumsum(parts.value_lengths().to_numpy(zero_copy_only=False)))
    flat = parts.flatten().to_numpy(zero_copy_only=False)
    table = documents.drop_columns(["batch", "parts"])
    for name, values in zip(("n_best", "count_sum"), sums):
        table = table.append_column(name, pa.array(np.diff(np.append(0, np.cumsum(values[flat]))[ends].astype(np.int64))))
    return table


def token_alignment_job(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Alignment of a byte-level and a piece vocabulary over every document.

    ``tokenizer_folder`` holds ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``; by default
    it is ``TOKENIZER_DIR``.
    """
    files = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    return align(read_table(spark, folder, "documents"), os.path.join(files, "byte_bpe_50k.json"), os.path.join(files, "piece_bpe_32k.model"))
