"""Outputs of graph, text and file jobs on small tables made up here."""

import math

from tessera.plans import text
from tessera.sources import files


def adjacency(spark, lines):
    return spark.createDataFrame([(i, src, targets) for i, (src, targets) in enumerate(lines)], "line_id long, src long, targets array<long>")


def test_sequence_files_keep_every_pair(spark, tmp_path):
    pairs = [(1, "a"), (1, "a"), (-(1 << 31), ""), (7, "é\t\n𝔘"), (0, "x" * 70_000)]
    files.write_sequence_file(spark.createDataFrame(pairs, "k long, v string").repartition(3), "k", "v", f"{tmp_path}/pairs")
    assert sorted(tuple(r) for r in files.read_sequence_file(spark, f"{tmp_path}/pairs", "k", "v").collect()) == sorted(pairs)


def test_errors_of_sampled_lists_match_the_lists_themselves(spark):
    words = " ".join(f"w{i} " * (40 - i) for i in range(40))
    docs = spark.createDataFrame([(i, words) for i in range(4)] + [(9, None), (10, "")], "doc_id long, text string")
    rates = (1.0, 0.5, 0.02)
    found = {(r.k, r.rate): r.error for r in text.sampling_sweep(docs, ks=(5, 20), rates=rates).collect()}
    assert len(found) == 6
    for i, rate in enumerate(rates):
        for k in (5, 20):
            exact, sampled = ({r.word for r in rows.collect()} for rows in (
                text.top_words(docs, k), text.top_words_sampled(docs, k, rate, seed=text.DEFAULT_SEED + i)))
            assert abs(found[k, rate] - (1 - len(exact & sampled) / k)) < 1e-12
    assert found[5, 1.0] == 0 and found[20, 0.02] > 0
