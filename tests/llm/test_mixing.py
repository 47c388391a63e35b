"""Mixing rates on small invented texts: held-out accuracy, targets and odd rows."""

import random

import numpy as np
import pytest

from tessera.llm import mixing


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up documents of three kinds, half of them labelled."""
    rng = random.Random(3)
    plain = [f"{a}{b}" for a in ("wood", "lake", "hill", "rain", "moss") for b in range(30)]
    kinds = {"good": lambda: [rng.choice(plain) for _ in range(150)],
             "toxic": lambda: [rng.choice(plain + ["nasty", "rotten", "vile"] * 10) for _ in range(150)],
             "poor": lambda: ["|" if i % 2 else rng.choice(plain) for i in range(150)]}
    rows, labels, truth = [], [], {}
    for i in range(400):
        kind = "good" if i % 5 < 3 else "toxic" if i % 5 == 3 else "poor"
        rows.append((i, " ".join(kinds[kind]()), "en", 1.0))
        truth[i] = kind
        if i % 2:
            labels.append((i, int(kind != "poor"), int(kind == "toxic")))
    rows += [(None, "wood1 lake2", None, None), (900, None, "x", None), (901, "", "x", 2.0), (7, rows[7][1], "en", 1.0)]
    labels += [labels[0], (None, 1, 1), (2, None, None), (5000, 0, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, cell string, rate double")
    return docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), truth


def test_domains_of_unlabelled_documents(tables):
    docs, labels, truth = tables
    rows = mixing.rated(docs, labels).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert row.toxic + row.poor + row.good == pytest.approx(1) and row.rate >= 0
        assert row.copies in (int(row.rate), int(row.rate) + 1)
    held_out = [r for r in rows if r.doc_id in truth and r.doc_id % 2 == 0]
    right = sum(r[truth[r.doc_id]] > 0.5 for r in held_out)
    assert right >= 0.95 * len(held_out)


def test_expected_tokens_meet_the_targets(tables):
    docs, labels, truth = tables
    rows = mixing.rated(docs, labels).collect()
    reached = {d: sum(r.rate * r.n_tokens * r[d] for r in rows) for d in mixing.DOMAINS}
    good = sum(r.n_tokens * r.good for r in rows)
    total = mixing.REPEATS * good / mixing.WEIGHTS["good"]
    assert reached == {d: pytest.approx(total * w, abs=0.01 * total) for d, w in mixing.WEIGHTS.items()}
    assert all(r.copies >= 1 for r in rows if r.good > 0.9)


def test_rates_match_the_same_steps_in_numpy(spark):
    rng = np.random.default_rng(1)
    degrees = np.repeat(rng.dirichlet([0.5] * 3, 40), 3, axis=0)
    tokens = rng.integers(1, 500, 120)
    rows = spark.createDataFrame([(i, int(t), d.tolist()) for i, (t, d) in enumerate(zip(tokens, degrees))],
                                 "id int, n_tokens long, degrees array<double>")
    weights = {"toxic": 0.1, "poor": 0.3, "good": 0.6}
    found = {r.id: r.rate for r in mixing.with_rates(rows, weights, 1.5).collect()}
    rates = np.ones(120)
    present = tokens @ degrees
    target = 1.5 * present[2] / 0.6 * np.array([0.1, 0.3, 0.6])
    for _ in range(400):
        rates = np.maximum(0, rates - degrees @ ((rates * tokens) @ degrees / present - target / present))
    sums = np.array([found[i] for i in range(120)]) * tokens @ degrees
    assert np.abs(sums - rates * tokens @ degrees).max() < 0.02 * tokens.sum()


def test_mix_repeats_rows_and_keeps_columns(tables):
    docs, labels, truth = tables
    copies = {}
    for row in mixing.rated(docs, labels).collect():
        copies[row.doc_id] = copies.get(row.doc_id, 0) + row.copies
    mixed = mixing.mix(docs, labels)
    assert mixed.schema == docs.schema
    found = {}
    for row in mixed.collect():
        found[row.doc_id] = found.get(row.doc_id, 0) + 1
    assert found == {i: n for i, n in copies.items() if n}


def test_all_white_space_separates_words(tables, spark):
    _, labels, truth = tables
    docs = tables[0]
    text = next(r.text for r in docs.where("doc_id = 8").collect())
    assert truth[8] == "toxic"
    texts = [text, text.replace(" ", "\n"), text.replace(" ", "\t"), f"\n{text}\r\n", " \n"]
    more = spark.createDataFrame([(1000 + i, t, "x", 1.0) for i, t in enumerate(texts)], docs.schema)
    rows = mixing.rated(docs.unionByName(more), labels).where("doc_id >= 1000").orderBy("doc_id").collect()
    assert [r.n_tokens for r in rows] == [150] * 4 + [0] and all(r.toxic > 0.9 for r in rows[:4])


def test_short_good_documents_stay(spark):
    """Made-up documents: the good ones for training are long, the poor ones short and full of bars."""
    rng = random.Random(5)
    words = [f"{a}{b}{c}d" for a in "bdfgk" for b in "aeiou" for c in "lmnr"]
    text = lambda size, bars=0: " ".join(rng.choices(words, k=size) + ["|"] * bars)
    rows = [(i, text(20, 20) if i % 4 == 0 else text(150)) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i, _ in rows], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame(rows + [(1000 + i, text(15)) for i in range(40)], "doc_id long, text string")
    short = mixing.rated(docs, labels).where("doc_id >= 1000").collect()
    assert len(short) == 40 and all(r.good > 0.5 and r.copies > 0 for r in short)


def test_empty_tables(tables):
    docs, labels, _ = tables
    assert mixing.rated(docs.limit(0), labels).count() == 0
    even = mixing.rated(docs.limit(5), labels.limit(0)).first()
    assert even.toxic == pytest.approx(1 / 3) and even.good == pytest.approx(1 / 3)
