"""Greedy string tiling against a direct version on small invented texts."""

import random
import re

import pytest

from tessera.llm import decontamination


def direct_tiling(doc, item, least=decontamination.MIN_TILE):
    """Words of ``item`` covered by tiles, always marking one of the longest free matches."""
    used_doc, used_item = set(), set()
    while True:
        best = (0, 0, 0)
        for i in range(len(doc)):
            for j in range(len(item)):
                k = 0
                while (i + k < len(doc) and j + k < len(item) and doc[i + k] == item[j + k]
                       and i + k not in used_doc and j + k not in used_item):
                    k += 1
                if k > best[0]:
                    best = (k, i, j)
        k, i, j = best
        if k < least:
            return len(used_item)
        used_doc |= set(range(i, i + k))
        used_item |= set(range(j, j + k))


def plain(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


@pytest.fixture(scope="module")
def cases():
    rng = random.Random(4)
    items = {i: " ".join(f"i{i}w{k}," for k in range(10 + 7 * i)) for i in range(4)}
    items |= {7: "Too short!", 8: "f", 9: "four words, no more", 10: "too  short", 4: "never seen", 5: None, 6: "The same. Words, come here twice and the same words come here twice again!"}
    filler = lambda n: " ".join(f"f{rng.randrange(10**6)}" for _ in range(n))
    docs = [None, "", filler(50), items[0].upper(), filler(3) + " " + items[2] + "\n" + filler(9)]
    for i in range(4):
        words = items[i].split()
        half = len(words) // 2
        docs.append(" ".join(words[half:]) + " x " + filler(4) + "\n" + " ".join(words[:half]))
        docs.append(" ".join(words[: len(words) * 6 // 10]) + " " + filler(20))
        docs.append(" ".join(w for k, w in enumerate(words) if k % 7 != 6) + " " + items[3])
    docs += ["this is too short", "too", "short too short too short", "no more four words", "F", filler(9) + " four words no-more"]
    docs += [items[6], "come here twice the same words " * 300, items[1] + " " + items[1]]
    return docs, items


def test_found_items_match_direct_tiling(spark, cases, monkeypatch):
    texts, items = cases
    docs = spark.createDataFrame([(i, t, 1.5) for i, t in enumerate(texts)], "doc_id long, text string, coverage double")
    benchmark = spark.createDataFrame([(i, t) for i, t in items.items()], "item_id long, text string")
    expected = {}
    for d, text in enumerate(texts):
        for i, item in items.items():
            size = len(plain(item))
            covered = direct_tiling(plain(text), plain(item), min(size, decontamination.MIN_TILE)) if text and item and len(text) < 5000 else 0
            if size and covered >= 0.8 * size:
                expected[d, i] = covered
    assert len(expected) > 10
    long = texts.index("come here twice the same words " * 300)
    for block in (decontamination.BLOCK_CHARS, 100):
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
        found = {(r.doc_id, r.item_id): r.covered_words for r in decontamination.contaminated(docs, benchmark).collect()}
        assert {k: v for k, v in found.items() if k[0] != long} == expected
        kept = decontamination.drop_contaminated(docs, benchmark)
        assert kept.schema == docs.schema
        assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {d for d, _ in found}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contaminated(docs, none).count() == 0
    assert decontamination.drop_contaminated(docs, none).count() == 1
    assert decontamination.contaminated(docs.limit(0), none).count() == 0
