"""Search for benchmark items in documents by greedy string tiling.

A tile is a run of words that a document and a benchmark item share, with no word in
two tiles.  The longest tile is marked first, then the longest of what is left, and so
on.  An item counts as found when its tiles cover most of its words, in whatever order
the document has them.

Tiles come from windows of ``MIN_TILE`` words, hashed by Karp-Rabin for the document
and looked up among the hashed windows of all items; matching windows that follow one
another form a longer match.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import whole_text
from tessera.llm.words import hash_spans, hash_windows, pieces, plain_words
from tessera.session import read_table

#: Fewest words of a tile.
MIN_TILE = 5
#: Share of an item's words that tiles must cover.
MIN_COVERAGE = 0.8
#: Characters of benchmark text that one pass over the documents searches for.
BLOCK_CHARS = 16 << 20

MATCH = "struct<item_id: bigint, covered_words: bigint, item_words: bigint, coverage: double>"


@dataclass
class Items:
    """Benchmark items: word hashes of all of them in a row, and their windows by hash."""

    ids: list[int | None]
    bounds: np.ndarray
    hashes: np.ndarray
    windows: np.ndarray
    places: np.ndarray
    #: Items with fewer words than a tile, by their number of words: hashes of the whole items, sorted, and which they are.
    short: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, ids: list[int | None], texts: list[str]) -> Items:
        words = plain_words(pa.array(texts, pa.string()))
        hashes = hash_spans(words.data, words.start, words.end)
        windows, places = _windows(hashes, words.text, MIN_TILE)
        order = np.argsort(windows, kind="stable")
        short = {}
        for size in range(1, MIN_TILE):
            which = np.flatnonzero(np.diff(words.bounds) == size)
            if len(which):
                whole = hash_windows(hashes, size)[words.bounds[which]]
                by_hash = np.argsort(whole, kind="stable")
                short[size] = whole[by_hash], which[by_hash]
        return cls(ids, words.bounds, hashes, windows[order], places[order], short)


def _windows(hashes: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the windows of ``size`` words that lie in one text, and the first word of each."""
    windows = hash_windows(hashes, size)
    places = np.flatnonzero(text[: len(windows)] == text[len(text) - len(windows) :])
    return windows[places], places


def _blocks(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The items, in parts of bounded size that each executor can hold."""
    ids, texts, size = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), whole_text()).toLocalIterator():
        if texts and size + len(row[1]) > BLOCK_CHARS:
            yield benchmark.sparkSession.sparkContext.broadcast(Items.of(ids, texts))
            ids, texts, size = [], [], 0
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1])
    yield benchmark.sparkSession.sparkContext.broadcast(Items.of(ids, texts))


def _matches(items: Broadcast) -> Column:
    """For a column ``text``, the items found in it."""
    def search(texts: pa.Array) -> pa.Array:
        found = [row for a, b in pieces(texts) for row in _search(texts.slice(a, b - a), items.value)]
        return pa.array(found, pa.list_(pa.struct({
            "item_id": pa.int64(), "covered_words": pa.int64(), "item_words": pa.int64(), "coverage": pa.float64()})))

    return F.arrow_udf(search, f"array<{MATCH}>").asNondeterministic()(whole_text())


def _search(texts: pa.Array, items: Items) -> list[list[dict]]:
    words = plain_words(texts)
    hashes = hash_spans(words.data, words.start, words.end)
    windows, places = _windows(hashes, words.text, MIN_TILE)
    # Every pair of equal windows; most documents have none.
    low = np.searchsorted(items.windows, windows, side="left")
    count = np.searchsorted(items.windows, windows, side="right") - low
    hits = np.flatnonzero(count)
    count = count[hits]
    here = np.repeat(places[hits], count)
    there = items.places[np.repeat(low[hits] - np.cumsum(count) + count, count) + np.arange(count.sum())]
    for step in range(MIN_TILE):
        same = hashes[here + step] == items.hashes[there + step]
        here, there = here[same], there[same]
    text, item = words.text[here], np.searchsorted(items.bounds, there, side="right") - 1

    order = np.lexsort((there, there - here, item, text))
    here, there, text, item = here[order], there[order], text[order], item[order]
    pairs = np.flatnonzero(np.append(True, (np.diff(text) != 0) | (np.diff(item) != 0))) if len(here) else []
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    for a, b in zip(pairs, [*pairs[1:], len(here)]):
        size = int(items.bounds[item[a] + 1] - items.bounds[item[a]])
        covered = tiled_words(here[a:b], there[a:b])
        if covered >= MIN_COVERAGE * size:
            found[text[a]].append({"item_id": items.ids[item[a]], "covered_words": covered, "item_words": size, "coverage": covered / size})

    for size, (whole, which) in items.short.items():
        windows, places = _windows(hashes, words.text, size)
        low = np.searchsorted(whole, windows, side="left")
        hits = np.flatnonzero(np.searchsorted(whole, windows, side="right") > low)
        for at, first in np.unique(np.stack([words.text[places[hits]], low[hits]], axis=1), axis=0).tolist():
            for i in which[first : np.searchsorted(whole, whole[first], side="right")].tolist():
                found[at].append({"item_id": items.ids[i], "covered_words": size, "item_words": size, "coverage": 1.0})
    return found


def tiled_words(here: np.ndarray, there: np.ndarray) -> int:
    """Words that greedy tiling covers, given where equal windows start in two texts.

    The places are sorted by their distance ``there - here``, then by place.
    """
    steps = np.flatnonzero((np.diff(there) != 1) | (np.diff(here) != 1)) + 1
    cuts = [0, *steps.tolist(), len(here)]
    left = [(-(b - a + MIN_TILE - 1), int(here[a]), int(there[a])) for a, b in zip(cuts, cuts[1:])]
    heapq.heapify(left)
    used_here: set[int] = set()
    used_there: set[int] = set()
    while left:
        length, x, y = heapq.heappop(left)
        taken = [i for i in range(-length) if x + i in used_here or y + i in used_there]
        if not taken:
            used_here.update(range(x, x - length))
            used_there.update(range(y, y - length))
            continue
        for a, b in zip([-1, *taken], [*taken, -length]):
            if b - a - 1 >= MIN_TILE:
                heapq.heappush(left, (-(b - a - 1), x + a + 1, y + a + 1))
    return len(used_there)


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that contain benchmark items: ``doc_id``, ``item_id``, ``covered_words``,
    ``item_words`` and ``coverage``, one row for each document and item.

    Words are compared without case and punctuation.  Null texts are empty.  An item
    with fewer words than a tile is found where the document has all of it in one run; one
    without words is never found.  An item without an id is reported with null.
    """
    found = None
    for items in _blocks(benchmark):
        part = docs.select("doc_id", F.explode(_matches(items)).alias("match")).select("doc_id", "match.*")
        found = part if found is None else found.unionByName(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item is found, with their columns unchanged."""
    for items in _blocks(benchmark):
        rows = docs.select(F.struct("*").alias("row"), "text").select("row", _matches(items).alias("matches"))
        docs = rows.where(F.size("matches") == 0).select("row.*")
    return docs


def decontamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that contain items of the benchmark."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
