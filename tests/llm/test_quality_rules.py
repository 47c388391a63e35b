"""Counts of the quality rules against plain Python on small invented texts."""

import random
import re
from collections import Counter

from tessera.llm import quality_rules


def direct_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    longest, covered = 0, set()
    for i in range(len(words)):
        for j in range(i + 1, len(words)):
            k = 0
            while j + k < len(words) and words[i + k] == words[j + k]:
                k += 1
            if k >= quality_rules.MIN_REPEAT:
                longest = max(longest, k)
                covered |= {*range(i, i + k), *range(j, j + k)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(covered), longest)


def test_counts_match_direct_computation(spark):
    rng = random.Random(1)
    texts = [None, "", " ", "\n\n", "one", "a a a", "x " * 60, "a\na\n a\na \n\n", "# * né | 𝔘 <b>\x1c\x85 x"]
    for size in (5, 40, 80, 120):
        for vocabulary in (2, 5, 60):
            words = [f"w{rng.randrange(vocabulary)}é" for _ in range(size)]
            copied = words[: size // 2] + ["end"] + words[size // 4 : size // 2] * 2
            texts += ["\n".join(words), " ".join(copied), " ".join(words[:11] * 2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("doc_id", "n_words")
    docs = docs.selectExpr("n_words as doc_id", "text", "'clash' as n_words", "1 as kept")
    found = {r.doc_id: tuple(r[m] for m in quality_rules.MEASURES) for r in quality_rules.measure(docs).collect()}
    assert found == {i: direct_counts(t) for i, t in enumerate(texts)}


def test_verdicts(spark):
    fresh = [f"w{i}" for i in range(1000)]
    texts = {
        1: " ".join(fresh),
        2: " ".join(fresh[:49]),
        3: " ".join(fresh[:50]),
        4: "same old words " * 100,
        5: " ".join(fresh[:13] + fresh[20:60] + fresh[:13]),
        6: " ".join(fresh + fresh[:201]),
        7: None,
    }
    docs = spark.createDataFrame([(i, t, "en") for i, t in texts.items()], "doc_id long, text string, row string")
    judged = {r.doc_id: (r.base_failed, r.kept) for r in quality_rules.judged(docs).collect()}
    assert judged == {1: (False, True), 2: (True, False), 3: (False, True), 4: (True, False), 5: (False, True),
                      6: (False, False), 7: (True, False)}
    kept = quality_rules.keep_good(docs)
    assert kept.schema == docs.schema and {r.doc_id for r in kept.collect()} == {1, 3, 5}
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def test_each_limit_on_repeats_rejects_by_itself(spark):
    fresh = [f"w{i}" for i in range(1000)]
    parts = [fresh[i : i + 22] for i in (0, 100, 200)]
    texts = {
        "covered": sum(parts, []) + fresh[300:468] + sum(reversed(parts), []),  # 44% in passages of 22 words
        "longest": fresh[:600] + fresh[:70],
        "neither": fresh[:600] + fresh[:50],
    }
    docs = spark.createDataFrame([(name, " ".join(words)) for name, words in texts.items()], "doc_id string, text string")
    judged = {r.doc_id: (r.base_failed, r.kept) for r in quality_rules.judged(docs).collect()}
    assert judged == {"covered": (False, False), "longest": (False, False), "neither": (False, True)}
