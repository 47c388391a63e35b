"""Rounds that send values along links stored in blocks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tessera.operators.blocks import block_numbers, block_of, exchange, in_blocks
from tessera.plans import ml


def test_every_block_has_a_partition_and_links_stay_in_place(spark):
    numbers = block_numbers(spark, 100)
    assert len(set(numbers)) == len(numbers) == 16
    links = in_blocks(spark.range(400).select(block_of("id", numbers).alias("block"), "id"), "links", numbers)
    assert len(set(block_numbers(spark, 39_000_000))) == 20

    def count(own: pa.Table, sent: pa.Table) -> pa.Table:
        return pa.table({"block": own["block"][:1], "n": [len(own) + len(sent)]})

    values = links.groupBy("block").agg(F.count("*").alias("n"))
    found = exchange(links, spark.createDataFrame(values.collect(), values.schema), count)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert sum(r.n for r in found.collect()) == 400 + 16
    assert found.select(F.spark_partition_id()).distinct().count() == 16


def test_factors_go_once_to_each_block_and_solve_all_its_ratings(spark):
    rows = [(u, p, float((u * p) % 5 + 1)) for u in range(12) for p in range(40) if (u + p) % 3 or u == 0]
    rows += [rows[0], (None, 3, 2.0), (5, None, 4.0), (5, 1, None)]
    ratings = spark.createDataFrame(rows, "user_id long, product_id long, rating double")
    numbers = block_numbers(spark, 0)
    _, needed = ml._rating_blocks(ratings.withColumnRenamed("rating", "r"), "product_id", "user_id", numbers)
    to = [r.block for r in needed.where("id = 0").collect()]
    assert len(to) == len(set(to)) <= len(numbers) < 40

    users, products = ml.als(ratings, iters=2, scale_by_count=True)
    x = {r.id: np.array(r.factors) for r in users.collect()}
    y = {r.id: np.array(r.factors) for r in products.collect()}
    assert set(x) == {None, *range(12)} and set(y) == {None, *range(40)}
    for user, found in x.items():
        rated = [(y[p], r) for u, p, r in rows if u == user and p is not None and r is not None]
        a = sum(np.outer(v, v) for v, _ in rated) + 0.01 * len(rated) * np.eye(3)
        assert np.allclose(a @ found, sum(v * r for v, r in rated), rtol=1e-8)
