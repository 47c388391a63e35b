"""Near-duplicate groups against a direct computation on small invented texts."""

import itertools
import random
import re

import pytest
import xxhash

from tessera.llm import simhash_dedup
from tessera.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, fingerprint string"


def direct_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def direct_groups(values, near):
    """Smallest reachable key of every key, by depth-first search."""
    group = {}
    for start in sorted(values):
        stack = [start]
        while stack:
            x = stack.pop()
            if x not in group:
                group[x] = start
                stack += [y for y in values if y not in group and near(values[x], values[y])]
    return group


def invented_texts():
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        words = [rng.choice("alpha Beta gamma délta eps zeta".split()) + str(rng.randrange(40)) for _ in range(300)]
        texts += [" ".join(words), "\n".join(words)]
        for _ in range(3):
            changed = list(words)
            changed[rng.randrange(300)] = "changed"
            texts.append(" ".join(changed))
    return texts + [None, "", " \t\n", "one", "ONE", "two words", " ", "word " * 20_000, "𝔘𝔫𝔦 code 𝔘𝔫𝔦 code"]


def test_fingerprints_and_groups_match_direct_computation(spark):
    rows = [(i, text, "en", "clash") for i, text in enumerate(invented_texts(), 3)]
    prints = simhash_dedup.fingerprints(spark.createDataFrame(rows, SCHEMA)).cache()
    expected = {i: direct_fingerprint(text) for i, text, *_ in rows}
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in prints.collect()} == expected
    groups = direct_groups(expected, lambda x, y: (x ^ y).bit_count() <= 2)
    assert {r.doc_id: r.component_id for r in simhash_dedup.near_duplicate_groups(prints).collect()} == groups


@pytest.mark.parametrize("crowded", [0, 0.05, 4])
@pytest.mark.parametrize("distance", [1, 2, 3])
def test_no_link_is_lost_in_crowded_blocks(spark, monkeypatch, crowded, distance):
    monkeypatch.setattr(simhash_dedup, "CROWDED", crowded)
    rng = random.Random(distance)
    centres = [rng.getrandbits(63) for _ in range(4)]
    prints = {0}
    for centre in centres:
        for _ in range(60):
            prints.add(centre ^ sum(1 << b for b in rng.sample(range(63), rng.randrange(6))))
    values = dict(enumerate(sorted(prints)))
    table = spark.createDataFrame(list(values.items()), "id long, fingerprint long")
    number = {value: i for i, value in values.items()}
    found = {number[r.id]: number[r.component] for r in connected_components(simhash_dedup.links(table, distance)).collect()}
    expected = direct_groups(values, lambda x, y: (x ^ y).bit_count() <= distance)
    assert {i: found.get(i, i) for i in values} == expected


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(200))
    rows = [(4, text), (2, text), (2, text), (9, "other words here"), (9, "entirely different text"), (None, text), (7, None), (8, "")]
    docs = spark.createDataFrame([(*r, "en", "x") for r in rows], SCHEMA)
    kept = simhash_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    # Of two texts under one id both stay, as they belong to different groups only by text.
    assert sorted((r.doc_id is None, r.doc_id, r.text) for r in kept.collect() if r.doc_id != 9) == [
        (False, 2, text), (False, 7, None), (True, None, text)]


def test_rows_without_an_id_link_others(spark):
    prints = [(1, 0), (None, 3), (2, 15), (9, 15), (None, 1 << 40 | 0xFF00), (5, -1), (None, -1), (3, -4)]
    table = spark.createDataFrame([(i, 0, x) for i, x in prints], "doc_id long, text_key long, fingerprint long")
    found = {(r.doc_id, r.fingerprint): r.component_id for r in simhash_dedup.near_duplicate_groups(table).collect()}
    assert found == {(1, 0): 1, (None, 3): 1, (2, 15): 1, (9, 15): 1, (None, 1 << 40 | 0xFF00): None, (5, -1): 3, (None, -1): 3, (3, -4): 3}


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert simhash_dedup.near_duplicate_groups(simhash_dedup.fingerprints(docs)).count() == 0
    assert simhash_dedup.drop_near_duplicates(docs).count() == 0


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(500, i) for i in range(300, 400)]
    edges = chain + hub + [(7, 7), (None, 3)] + hub[:5]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    ends = set(itertools.chain(*chain))
    assert {i: c for i, c in found.items() if i != c} == {**{i: 100 for i in ends if i > 100}, **{i: 300 for i in (*range(301, 400), 500)}}
