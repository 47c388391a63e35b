"""Near-duplicate documents by SimHash fingerprints and pivot distances.

A document's 64-bit fingerprint holds, for every bit, the majority of its shingles'
hashes.  Two documents are near-duplicates when few bits differ.  The search runs on
distinct fingerprints only, so copies cost one row however many there are:

1. Fingerprints that differ in at most ``d`` bits agree on two of ``d + 2`` blocks of
   bits.  Joining on the bits of two blocks brings every such pair together.
2. A table holds each fingerprint's Hamming distance to a set of reference
   fingerprints.  By the triangle inequality, a pair whose distances to any
   reference differ by more than ``d`` is discarded.
3. The surviving pairs are verified bit by bit and joined into groups.

A block value that very many different fingerprints share would still make too many
pairs.  Its members meet at their neighbours instead: two fingerprints are within
``d`` bits exactly if some value lies within ``d // 2`` bits of one and ``d - d // 2``
of the other, and only a small ball of fingerprints can surround one value.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.tables import stored, whole_text
from tessera.llm.words import find_words, pieces, single_spaced, without_case
from tessera.session import read_table

#: Seed of the shingle hashes (XXH64).
HASH_SEED = 42
#: Reference fingerprints, fixed at random.
PIVOTS = [int(x) for x in np.random.default_rng(64).integers(-(1 << 63), 1 << 63, 8, dtype=np.int64)]
#: All pairs of fingerprints with a common block value are compared, unless there are more
#: than so many times the values around one fingerprint; those values are then the shorter way.
CROWDED = 4


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text) and ``fingerprint`` of every row.

    Words are runs of characters other than ASCII white space, with A to Z lower-cased.
    Every occurrence of a shingle counts.  A text with fewer words than a shingle is
    one shingle; a null text or one without words has fingerprint 0.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64(whole_text()).alias("text_key"), whole_text().alias("text"))
    return texts.mapInArrow(partial(_fingerprint_batches, shingle_words=shingle_words), "doc_id long, text_key long, fingerprint long")


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_fingerprints(batch["text"].slice(first, last - first), shingle_words) for first, last in pieces(batch["text"])]
        prints = np.concatenate(found) if found else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(prints)], ["doc_id", "text_key", "fingerprint"])


def _fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = find_words(texts)
    words.data = without_case(words.data)
    joined, start, end = single_spaced(words)
    view, digest = memoryview(joined), xxhash.xxh64_intdigest
    prints = np.zeros(len(texts), np.uint64)
    for i, (first, last) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
        if first < last:
            count = max(last - first - shingle_words + 1, 1)
            spans = zip(start[first : first + count].tolist(), end[last - count : last].tolist())
            hashes = np.fromiter((digest(view[a:b], HASH_SEED) for a, b in spans), "<u8", count)
            ones = np.unpackbits(hashes.view(np.uint8).reshape(count, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
            prints[i] = np.packbits(2 * ones > count, bitorder="little").view("<u8")[0]
    return prints.view(np.int64)


def near_duplicate_groups(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """``prints`` with ``component_id``, the smallest doc_id reachable over near-duplicates.

    ``prints`` is what ``fingerprints`` returns, read more than once.  Rows without a
    doc_id link others like any row, but name no group: a group of such rows alone has
    a null ``component_id``.
    """
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "fingerprints")
    # Groups first go by a fingerprint.  Only fingerprints with a link need another name than their own smallest doc_id.
    groups = connected_components(links(distinct, max_distance)).withColumnRenamed("id", "fingerprint")
    groups = groups.unionByName(groups.select(F.col("component").alias("fingerprint"), "component").distinct())
    names = distinct.join(groups, "fingerprint").groupBy("component").agg(F.min("smallest").alias("name"))
    linked = groups.join(names, "component").select("fingerprint", "name")
    named = distinct.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("name", "smallest").alias("component_id"))
    return prints.join(named, "fingerprint", "left")


def links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Pairs ``a``, ``b`` of fingerprints that connect all those within ``max_distance`` bits.

    ``distinct`` has one row for each ``fingerprint``.
    """
    keyed = distinct.select("fingerprint", F.explode(_block_keys(max_distance)).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    keyed = stored(keyed.join(shared, "key"), "blocks")

    crowded = F.col("members") > CROWDED * len(_masks(max_distance))

    # The distances of a fingerprint to all references fit in one number, eight bits each.
    distances = [F.shiftleft(_distance(F.col("fingerprint"), F.lit(p)).cast("long"), 8 * i) for i, p in enumerate(PIVOTS)]
    table = keyed.where(~crowded).select("key", "fingerprint", sum(distances[1:], distances[0]).alias("pivots"))
    a, b = table.alias("a"), table.alias("b")
    near = F.greatest(*(F.abs(_pivot("a.pivots", i) - _pivot("b.pivots", i)) for i in range(len(PIVOTS)))) <= max_distance
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.fingerprint") < F.col("b.fingerprint")) & near)
    pairs = pairs.where(_distance(F.col("a.fingerprint"), F.col("b.fingerprint")) <= max_distance)
    return pairs.select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")).unionByName(
        _links_by_neighbour(keyed.where(crowded), max_distance)).distinct()


def _pivot(table: str, i: int) -> Column:
    return F.shiftright(table, 8 * i).bitwiseAND(F.lit(127))


def _masks(max_distance: int) -> list[int]:
    """Bits to change for all values within half of ``max_distance``, rounded up."""
    return [sum(1 << bit for bit in bits) for size in range((max_distance + 1) // 2 + 1) for bits in combinations(range(64), size)]


def _links_by_neighbour(dense: DataFrame, max_distance: int) -> DataFrame:
    """Links among fingerprints of crowded blocks, through the values around them."""
    inner = max_distance // 2
    ball = F.array(*(F.lit(m - (1 << 64) if m >> 63 else m) for m in _masks(max_distance)))
    around = dense.select("fingerprint").distinct().select("fingerprint", F.explode(ball).alias("mask")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("value"), (F.bit_count("mask") <= inner).alias("inner"))
    groups = around.groupBy("value").agg(
        F.min(F.when(F.col("inner"), F.col("fingerprint"))).alias("a"), F.collect_list("fingerprint").alias("members"))
    return groups.where("a is not null and size(members) > 1").select("a", F.explode("members").alias("b")).where("a != b")


def _block_keys(max_distance: int) -> Column:
    """For every two of ``max_distance + 2`` blocks, their bits and their number as one value."""
    count = max_distance + 2
    cuts = [64 * i // count for i in range(count + 1)]
    blocks = [F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1)) for low, high in zip(cuts, cuts[1:])]
    return F.array(*(F.xxhash64(F.lit(n), x, y) for n, (x, y) in enumerate(combinations(blocks, 2))))


def _distance(x: Column, y: Column) -> Column:
    return F.bit_count(x.bitwiseXOR(y))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one row of every group of near-duplicates, all columns unchanged.

    The row with the smallest doc_id stays.  Rows without a doc_id all stay.
    """
    grouped = near_duplicate_groups(stored(fingerprints(docs, shingle_words), "prints"), max_distance)
    stay = grouped.where("doc_id is not null").groupBy("component_id", "doc_id", "text_key").agg(F.count("*").alias("copies"))
    stay = stay.groupBy("component_id").agg(F.min(F.struct("doc_id", "text_key", "copies")).alias("stay")).select("stay.*")
    stay = stored(stay, "stay")

    def among(rows: DataFrame) -> DataFrame:
        same = (docs["doc_id"].cast("long") == rows["doc_id"]) & (F.xxhash64(F.coalesce(docs["text"].cast("string"), F.lit(""))) == rows["text_key"])
        return docs.join(rows, same, "left_semi")

    # Only rows that are repeated as a whole need a shuffle to leave one of them.
    return among(stay.where("copies = 1")).unionByName(
        among(stay.where("copies > 1")).dropDuplicates(["doc_id"])).unionByName(docs.where(docs["doc_id"].isNull()))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    prints = stored(fingerprints(read_table(spark, folder, "documents")), "prints")
    hexadecimal = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return near_duplicate_groups(prints).select("doc_id", hexadecimal.alias("fingerprint"), "component_id")
