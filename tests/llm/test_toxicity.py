"""Toxicity scores: exact nearest examples, held-out accuracy, and odd rows."""

import random

import numpy as np
import pytest

from tessera.llm import toxicity

# Made-up words; those with the beginnings below stand for insults in the tests.
BAD = ["zorg", "blecht"]


def texts(n: int, seed: int) -> list[tuple[int, str, int]]:
    """Made-up texts of random words; a toxic one holds a few words with a bad beginning."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("aeioulmnrst") for _ in range(rng.randrange(2, 8)))
    rows = []
    for i in range(n):
        words = [word() for _ in range(rng.randrange(5, 120))]
        toxic = int(rng.random() < 0.15)
        for _ in range(toxic * rng.randrange(1, 4)):
            words.insert(rng.randrange(len(words)), rng.choice(BAD) + word())
        rows.append((i, " ".join(words), toxic))
    return rows


def test_nearest_examples_equal_a_full_comparison():
    rng = np.random.default_rng(1)
    terms = [np.sort(rng.choice(40, rng.integers(0, 7), replace=False)) for _ in range(900)]
    counts = [rng.integers(1, 5, len(t)) for t in terms]
    idf = rng.random(40) + 0.5
    index = toxicity.build_index(list(range(900)), rng.integers(0, 2, 900).tolist(), terms, counts, idf)
    vectors = np.zeros((len(index.ids), 40))
    for row, i in zip(vectors, index.ids):
        row[terms[i]] = toxicity.weigh(terms[i], counts[i], idf)
    for t, n in zip(terms[:200], counts[:200]):
        if len(t):
            weights = toxicity.weigh(t, n, idf)
            cosines = np.round(vectors[:, t] @ weights, 12)
            expected = [i for i in np.lexsort((np.arange(len(cosines)), -cosines))[:15] if cosines[i] > 0]
            found, near = toxicity.nearest(index, t, weights, 15)
            assert found.tolist() == expected and np.allclose(near, cosines[expected])


def test_steps_rise_and_keep_the_total():
    votes, toxic = np.array([0.1, 0.2, 0.2, 0.5, 0.7, 0.9]), np.array([0, 1, 0, 0, 1, 1.0])
    place, share = toxicity.rising_steps(votes, toxic)
    assert (np.diff(place) > 0).all() and (np.diff(share) > 0).all()
    assert share[-1] == 1 and np.interp(0.05, place, share) == 0


def test_held_out_accuracy(spark):
    rows = texts(3000, 7)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").repartition(4)
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 5], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score_texts(docs, labels).collect()}
    held = [(found[i], toxic) for i, _, toxic in rows if i % 5 == 0]
    assert sum((r.score >= 0.5) == bool(toxic) for r, toxic in held) >= 0.98 * len(held)
    caught = [r for r, toxic in held if toxic and r.score >= 0.5]
    assert all(r.neighbours and any(word.startswith(("zorg", "blec")) for word in r.evidence) for r in caught)


def test_odd_rows(spark):
    rows = texts(600, 8)
    odd = [(None, None), (None, "zorgus"), (10_000, ""), (10_001, "word " * 200_000 + "zorgus"), (5, rows[5][1]), (5, rows[5][1])]
    docs = spark.createDataFrame([(*r, "x") for r in [*(r[:2] for r in rows), *odd]], "doc_id long, text string, terms string")
    labels = spark.createDataFrame([*((r[0], r[2]) for r in rows), (None, 1), (3, None), (4, 7)], "doc_id long, toxic int")
    found = toxicity.score_texts(docs, labels).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in found)
    assert len({r.score for r in found if r.doc_id == 5}) == 1
    assert {r.doc_id: r.score for r in found}[10_001] >= 0.5 > {r.doc_id: r.score for r in found}[10_000]


@pytest.mark.parametrize("rows, labels", [([], []), ([(1, "a")], []), ([(1, "a"), (2, None)], [(1, 1), (2, 1)])])
def test_without_texts_or_without_both_labels(spark, rows, labels):
    docs, labels = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    found = toxicity.score_texts(docs, labels).collect()
    assert len(found) == len(rows) and {r.score for r in found} <= ({1.0} if labels.count() else {0.0})
