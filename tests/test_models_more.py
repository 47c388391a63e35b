"""More jobs checked against direct Python models on the small tables."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd

from tessera.functions.stats import normal_two_sided, student_t_two_sided
from tessera.operators import approx
from tessera.plans import cellular, clickstream, ml, stream_jobs


def test_mean_and_sum_bounds_by_key_follow_their_formulas(spark, data_dir):
    records = spark.read.parquet(f"{data_dir}/sf0.01/call_records.parquet")
    shard = {r["file_name"]: r["shard"] for r in approx.with_file_shard(records.select("file_name").distinct(), 10)
             .collect()}
    rows = [r for r in records.select("file_name", "proc_id", "duration_ms").collect()
            if shard[r["file_name"]] < 3 and r["duration_ms"] is not None]
    groups = defaultdict(list)
    for r in rows:
        groups[r["proc_id"]].append(float(r["duration_ms"]))
    means = {r["proc_id"]: r for r in approx.approx_mean_by_key(records, "proc_id", "duration_ms").collect()}
    sums = {r["proc_id"]: r for r in approx.approx_sum_by_key(records, "proc_id", "duration_ms").collect()}
    p = 0.3
    for k, v in groups.items():
        n, mean = len(v), float(np.mean(v))
        if n <= 1:
            assert means[k]["low"] is None
            continue
        s2 = float(np.var(v, ddof=1))
        c = normal_two_sided(0.95) if n >= 100 else student_t_two_sided(0.95, n - 1)
        assert math.isclose(means[k]["high"] - mean, c * math.sqrt(s2 / n), rel_tol=1e-9)
        big_n = (n + 1 - p) / p
        vn, vm = (n + 1) * (1 - p) / p ** 2, s2 / n
        var = mean * mean * vn + big_n * big_n * vm + vm * vn
        assert math.isclose(sums[k]["estimate"], mean * big_n, rel_tol=1e-9)
        assert math.isclose(sums[k]["high"] - sums[k]["estimate"], c * math.sqrt(var), rel_tol=1e-9)


def test_load_summaries_follow_the_load(spark, data_dir):
    records = spark.read.parquet(f"{data_dir}/odd/call_records.parquet")
    load = cellular.active_load(records).toPandas().sort_values(["station_id", "interval_start"])
    roll = cellular.load_rolling_mean(cellular.active_load(records)).toPandas()
    expect = load.groupby("station_id")["load"].transform(lambda s: s.rolling(4).mean()).fillna(0.0)
    merged = load.assign(expect=expect.round(4)).merge(roll, on=["station_id", "interval_start", "load"])
    assert len(merged) == len(load) and np.allclose(merged["expect"], merged["rolling_mean"], atol=1e-9)
    sd = cellular.load_stddev(cellular.active_load(records)).toPandas().set_index("station_id")
    want = load.groupby("station_id")["load"].agg(lambda s: float(np.std(s)))
    assert np.allclose(sd.loc[want.index, "sd_load"], want, atol=1e-9)
    ecdf = cellular.load_ecdf(cellular.active_load(records)).toPandas().set_index("load")["fraction"]
    for value, frac in ecdf.items():
        assert math.isclose(frac, float((load["load"] <= value).mean()), rel_tol=1e-12)


def test_live_word_count_equals_a_batch_count(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = {r["word"]: (r["n"], r["last_tick"]) for r in stream_jobs.live_word_count_job(spark, folder).collect()}
    posts = clickstream.ticked_posts(spark, folder).toPandas()
    want = {}
    for tick, text in zip(posts["tick"], posts["text"]):
        for w in (text or "").split(" "):
            if w:
                n, last = want.get(w, (0, 0))
                want[w] = (n + 1, max(last, int(tick)))
    assert got == want


def _simple_pagerank(edges, rounds):
    e = sorted(set(edges))
    out = defaultdict(list)
    for s, d in e:
        out[s].append(d)
    ranks = {s: 1.0 for s in out}
    for _ in range(rounds):
        recv = defaultdict(float)
        for s, r in ranks.items():
            for d in out.get(s, []):
                recv[d] += r / len(out[s])
        ranks = {v: 0.15 + 0.85 * x for v, x in recv.items()}
    return ranks


def test_parallel_seeding_gives_k_distinct_centres(spark, data_dir):
    pts = spark.read.parquet(f"{data_dir}/sf0.01/points.parquet")
    centres = [tuple(r["centre"]) for r in ml.kmeans_parallel_init(pts).collect()]
    assert len(centres) == 5 and len(set(centres)) == 5 and all(len(c) == 8 for c in centres)
    assert centres == [tuple(r["centre"]) for r in ml.kmeans_parallel_init(pts).collect()]


def test_state_expiry_on_page_views_matches_direct_model(spark, data_dir):
    views = clickstream.ticked_views(spark, f"{data_dir}/sf0.001")
    pdf = views.select("tick", "user_id").toPandas()
    last = int(pdf["tick"].max())
    by_tick = defaultdict(lambda: defaultdict(int))
    for t, u in zip(pdf["tick"], pdf["user_id"]):
        if not pd.isna(u):
            by_tick[int(t)][int(u)] += 1
    state, idle, want = {}, {}, set()
    for t in range(1, last + 1):
        seen = by_tick.get(t, {})
        for u in list(state):
            if u not in seen:
                idle[u] += 1
                if idle[u] >= 2:
                    del state[u], idle[u]
        for u, c in seen.items():
            state[u] = state.get(u, 0) + c
            idle[u] = 0
        want |= {(t, u, n) for u, n in state.items()}
    got = {(r["tick"], r["user_id"], r["total"]) for r in clickstream.state_expiry(views).collect()}
    assert got == want
