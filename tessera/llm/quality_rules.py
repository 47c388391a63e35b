"""Quality rules for documents: length, repeated words and long repeated passages.

Long repeats come from a suffix array over the words of each text.  Suffixes that
stand next to each other in sorted order share the longest prefixes; those shared
prefixes are the maximal repeated substrings.  The rules limit the share of words
that lie in any of them and the longest one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import whole_text
from tessera.llm.words import Words, find_words, hash_spans, hash_windows, mix, pieces
from tessera.session import read_table

#: Fewest words of a document.
MIN_WORDS = 50
#: Most words, in percent, that may lie in three-word windows found twice or more.
MAX_REPEAT_PERCENT = 50
#: Words from which on a repeated substring counts.
MIN_REPEAT = 10
#: Largest share of a document's words inside repeated substrings.  Far fewer than one clean text
#: in a thousand has more; three-word windows, which also repeat by chance, have a higher limit.
MAX_COVERED = 0.4
#: Longest repeated substring, as a share of the document's words.  Up to ``SHORT`` words are
#: always allowed, more than ``MAX_LONGEST`` never.
MAX_LONGEST_SHARE, SHORT, MAX_LONGEST = 0.1, 50, 200

SYMBOLS = b"#*$%&|<>"

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "covered_words", "longest_repeat"]


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts that the rules use.

    Words are runs of characters other than ASCII white space.  A null text counts as
    empty and gives zeros.

    * ``word_chars``: characters in words; ``n_symbols``: characters of ``#*$%&|<>``
    * ``n_dup_lines``: lines with a word that equal an earlier line
    * ``n_repeat_words``: words in three-word windows found twice or more
    * ``covered_words``: words inside substrings of ``MIN_REPEAT`` or more words that
      occur twice or more; ``longest_repeat``: words of the longest of them

    Existing columns with these names are replaced.
    """
    schema = "struct<" + ", ".join(f"{name}: bigint" for name in MEASURES) + ">"
    # Marked as nondeterministic so that a later filter doesn't compute the counts again.
    counts = F.arrow_udf(_measure_batch, schema).asNondeterministic()
    rows = docs.drop(*MEASURES).select(F.struct("*").alias("row"), counts(whole_text()).alias("counts"))
    return rows.select("row.*", "counts.*")


def _measure_batch(texts: pa.Array) -> pa.Array:
    parts = [_measures(find_words(texts.slice(a, b - a))) for a, b in pieces(texts)]
    found = np.concatenate(parts, axis=1) if parts else np.zeros((len(MEASURES), 0), np.int64)
    return pa.StructArray.from_arrays([pa.array(x) for x in found], MEASURES)


def _measures(words: Words) -> np.ndarray:
    texts = len(words.bounds) - 1
    hashes = hash_spans(words.data, words.start, words.end) + mix(words.text.astype(np.uint64))

    def per_text(marks: np.ndarray) -> np.ndarray:
        return np.bincount(words.text, marks, texts).astype(np.int64)

    # Characters are the bytes that don't continue one.
    data = words.data
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    symbols = np.concatenate([[0], np.cumsum(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)))])
    covered, longest = repeats(hashes, words.text)
    return np.stack([
        np.diff(words.bounds),
        per_text(chars[words.end] - chars[words.start]),
        np.diff(symbols[words.text_offsets]),
        _repeated_lines(words),
        per_text(_in_repeated_windows(hashes, words.text, 3)),
        per_text(covered),
        longest_per_text(longest, words.bounds),
    ])


def longest_per_text(longest: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    result = np.zeros(len(bounds) - 1, np.int64)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        result[full] = np.maximum.reduceat(longest, bounds[full])
    return result


def _repeated_lines(words: Words) -> np.ndarray:
    breaks = np.flatnonzero(words.data == 10)
    start = np.union1d(words.text_offsets[:-1], breaks + 1)
    start = start[start < len(words.data)]
    end = np.searchsorted(breaks, start)
    end = np.append(breaks, len(words.data))[end]
    text = np.searchsorted(words.text_offsets, start, side="right") - 1
    end = np.minimum(end, words.text_offsets[text + 1])
    filled = np.searchsorted(words.start, start) < np.searchsorted(words.start, end)
    start, end, text = start[filled], end[filled], text[filled]
    keys = hash_spans(words.data, start, end) + mix(text.astype(np.uint64))
    _, first = np.unique(keys, return_index=True)
    texts = len(words.bounds) - 1
    return np.bincount(text, minlength=texts) - np.bincount(text[first], minlength=texts)


def _in_repeated_windows(hashes: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    """Marks words that lie in a window of ``size`` words found twice or more in the text."""
    windows = hash_windows(hashes, size)
    inside = np.flatnonzero(text[: len(windows)] == text[size - 1 :][: len(windows)]) if len(windows) else np.zeros(0, np.int64)
    _, group, count = np.unique(windows[inside], return_inverse=True, return_counts=True)
    marked = np.zeros(len(hashes), bool)
    start = inside[count[group] > 1]
    for step in range(size):
        marked[start + step] = True
    return marked


def repeats(symbols: np.ndarray, text: np.ndarray, least: int = MIN_REPEAT) -> tuple[np.ndarray, np.ndarray]:
    """Words covered by repeated substrings, and the longest repeat that starts at each word.

    ``symbols`` holds a number for every word, different between texts.  The suffixes
    are sorted by prefix doubling: once ordered by their first ``size`` words, they are
    ordered by twice as many by looking up the rank of the word ``size`` further on.
    Suffixes that already differ from all others drop out.
    """
    n = len(symbols)
    covered, longest = np.zeros(n, bool), np.zeros(n, np.int64)
    _, group, count = np.unique(symbols, return_inverse=True, return_counts=True)
    # A rank is the number of suffixes in earlier groups; one more than any rank stands for the end.
    rank = np.append((np.cumsum(count) - count)[group], n)
    open_ = np.flatnonzero(count[group] > 1)
    levels, size = [rank], 1
    kept = open_
    while len(open_):
        key = rank[open_] * (n + 1) + rank[np.minimum(open_ + size, n)]
        order = np.argsort(key, kind="stable")
        open_, key = open_[order], key[order]
        at = np.arange(len(open_))
        new_old = np.append(True, np.diff(rank[open_]) != 0)
        new = np.append(True, np.diff(key) != 0)
        rank = rank.copy()
        rank[open_] += np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(new_old, at, 0))
        levels.append(rank)
        open_ = open_[~(new & np.append(new[1:], True))]
        size *= 2
        if size <= least:
            kept = open_

    # Neighbours in the sorted order; their common prefix is found from the longest steps down.
    kept = kept[np.argsort(rank[kept], kind="stable")]
    a, b = kept[:-1].copy(), kept[1:].copy()
    common = np.zeros(len(a), np.int64)
    for step, level in zip((1 << k for k in reversed(range(len(levels)))), reversed(levels)):
        same = level[a] == level[b]
        common[same] += step
        a[same] = np.minimum(a[same] + step, n)
        b[same] = np.minimum(b[same] + step, n)
    if len(kept):
        longest[kept] = np.maximum(np.append(common, 0), np.append(0, common))
    longest[longest < least] = 0
    start = np.flatnonzero(longest)
    edges = np.bincount(start, minlength=n + 1) - np.bincount(start + longest[start], minlength=n + 1)
    covered[:] = np.cumsum(edges)[:n] > 0
    return covered, longest


def judged(docs: DataFrame) -> DataFrame:
    """``measure(docs)`` with ``base_failed`` (too short or mostly repeated words) and
    ``kept``, false if that or a limit on repeated substrings rejects the document."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    longest = F.least(F.greatest(MAX_LONGEST_SHARE * F.col("n_words"), F.lit(SHORT)), F.lit(MAX_LONGEST))
    fine = (F.col("covered_words") <= MAX_COVERED * F.col("n_words")) & (F.col("longest_repeat") <= longest)
    return measure(docs).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & fine)


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their columns unchanged."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return judged(rows).where("kept").select("row.*")


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judged(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
