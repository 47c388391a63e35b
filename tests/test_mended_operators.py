"""Repeatable samples, vertex programs that run to their end, t quantiles, and exact keys of
user-defined aggregates."""

import pytest
from pyspark.sql import functions as F

from tessera.functions.stats import student_t_cdf, student_t_two_sided
from tessera.operators import udaf, vertex_program
from tessera.plans import reports


def test_bernoulli_sample_does_not_depend_on_file_splits(spark, data_dir):
    samples = []
    for size in ("128m", "20k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            samples.append(sorted(map(str, reports.sample_bernoulli_job(spark, f"{data_dir}/sf0.01").collect())))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert samples[0] == samples[1] and len(samples[0]) > 20


def test_an_unfinished_vertex_program_is_an_error(spark):
    vertices = spark.createDataFrame([(1, True)], "id long, active boolean")
    none = spark.createDataFrame([], "dst long, msg long")
    with pytest.raises(RuntimeError):
        vertex_program.run(vertices, none, lambda joined, step, _: (joined.select("id", "active"), none), max_supersteps=2)


@pytest.mark.parametrize("df, quantile", [(1, 12.7062), (2, 4.3027), (3, 3.1824), (4, 2.7764), (5, 2.5706), (10, 2.2281), (30, 2.0423), (101, 1.9837)])
def test_t_quantiles_match_published_tables(df, quantile):
    assert student_t_two_sided(0.95, df) == pytest.approx(quantile, abs=1e-4)
    assert student_t_cdf(0.0, df) == 0.5 and student_t_cdf(-1.0, df) == pytest.approx(1 - student_t_cdf(1.0, df))


def test_user_defined_aggregate_keeps_large_keys_and_values_apart(spark, monkeypatch):
    monkeypatch.setattr(udaf, "MAX_STATES", 2)
    big = 2**60
    rows = [(big + 1, big + 5), (big + 2, big + 6), (None, 1), (big + 1, None), (None, None), (big + 2, big + 7), (3, None)] * 2
    sets = udaf.aggregate(spark.createDataFrame(rows, "k long, v long").repartition(3), ["k"], ["v"],
                          udaf.distinct_set_with_count("v", "values", "n"))
    assert {r["k"]: (r["values"], r["n"]) for r in sets.collect()} == {
        big + 1: ([big + 5], 4), big + 2: ([big + 6, big + 7], 4), None: ([1], 4), 3: ([], 2)}
