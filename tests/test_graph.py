"""Graph jobs on small graphs built here, and against direct NumPy/Python models."""

from collections import defaultdict

from pyspark.sql import functions as F

from tessera.operators import vertex_program


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


def _ranks(df):
    return {r["vertex"]: round(r["rank"], 6) for r in df.collect()}


def _direct_closure(pairs):
    adj = defaultdict(set)
    for src, dst in pairs:
        adj[src].add(dst)
    expect = set()
    for s in list(adj):
        seen, todo = set(), list(adj[s])
        while todo:
            v = todo.pop()
            if v not in seen:
                seen.add(v)
                todo.extend(adj.get(v, ()))
        expect |= {(s, v) for v in seen}
    return expect


def test_vertex_program_halts_by_vote_and_by_silence(spark):
    verts = spark.createDataFrame([(v, True, 0) for v in "abcd"], "id string, active boolean, age int")
    none = spark.createDataFrame([], "dst string, msg int")

    def by_vote(j, step, _agg):
        return j.select("id", F.lit(step < 4).alias("active"), (F.col("age") + 1).alias("age")), none

    final, steps = vertex_program.run(verts, none, by_vote)
    assert {r["age"] for r in final.collect()} == {5} and steps == 5

    quiet = verts.withColumn("active", F.lit(False))
    first = spark.createDataFrame([("a", 1)], "dst string, msg int")

    def by_silence(j, step, _agg):
        msgs = spark.createDataFrame([("a", 1)] if step < 4 else [], "dst string, msg int")
        return j.select("id", F.lit(False).alias("active"), (F.col("age") + 1).alias("age")), msgs

    final, _ = vertex_program.run(quiet, first, by_silence, combiner=F.sum)
    assert {r["age"] for r in final.collect()} == {5}


def _numpy_split_sync(adj, updates, iters, start=1e-4):
    verts = sorted(adj)
    n = len(verts)
    half = {v: (0 if i < n // 2 else 1) for i, v in enumerate(verts)}
    size = {0: n // 2, 1: n - n // 2}
    val = {v: start for v in verts}
    if updates == 0:
        kinds = ["G"] * iters
    else:
        block = iters // updates
        kinds = (["L"] * (block - 1) + ["G"]) * updates
    for kind in kinds:
        recv = defaultdict(float)
        for v in verts:
            for d in adj[v]:
                if d in half and (kind == "G" or half[d] == half[v]):
                    recv[d] += val[v] / len(adj[v])
        new = dict(val)
        for v, s in recv.items():
            if s != 0:
                scope = n if kind == "G" else size[half[v]]
                new[v] = 0.15 / scope + 0.85 * s
        val = new
    return val
