"""Jobs without reference SQL, checked against direct Python models of their
definitions on the small tables."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np

from tessera.plans import cellular, clickstream, ml
from tests.test_cellular_load import _rows_for_model


def _presence_model(rows):
    """(station, interval) -> set of present subscribers, by walking intervals."""
    per = defaultdict(lambda: defaultdict(dict))
    for s, u, t, start, proc in rows:
        key = (start, -1 if proc is None else proc)
        cur = per[s][t].get(u)
        if cur is None or key > cur[0]:
            per[s][t][u] = (key, proc)
    present = {}
    for s, by_t in per.items():
        t, last, carried = min(by_t), max(by_t), set()
        while t <= last:
            recs = by_t.get(t, {})
            ended = {u for u, (_, p) in recs.items() if p in (11, 3)}
            present[(s, t)] = carried | set(recs)
            carried = present[(s, t)] - ended
            t += dt.timedelta(minutes=15)
    return present


def test_neighbor_flows_match_set_model(spark, data_dir):
    folder = f"{data_dir}/odd"
    records = spark.read.parquet(f"{folder}/call_records.parquet")
    stations = spark.read.parquet(f"{folder}/stations.parquet")
    present = _presence_model(_rows_for_model(records))
    live = {s for s, _ in present}
    first = {}
    for s, t in present:
        first[s] = min(first.get(s, t), t)
    nbrs = defaultdict(set)
    for r in stations.collect():
        s = int(r["station_hex"].strip().lower(), 16)
        for n in r["neighbors"]:
            nbrs[s].add(int(n.strip().lower(), 16))
    step = dt.timedelta(minutes=15)
    want = {}
    for (s, t), here in present.items():
        if s not in nbrs or t == first[s]:
            continue
        for n in nbrs[s]:
            if n in live:
                inflow = len(present.get((n, t - step), set()) & here)
                outflow = len(present.get((s, t - step), set()) & present.get((n, t), set()))
                want[(s, n, t)] = (inflow, outflow)
    got = {(r["station_id"], r["neighbor_id"], r["interval_start"]): (r["inflow"], r["outflow"])
           for r in cellular.neighbor_flows(records, stations).collect()}
    assert got == want


def test_incremental_windows_keep_seen_urls_at_zero(spark, data_dir):
    views = clickstream.ticked_views(spark, f"{data_dir}/sf0.001")
    ticks = [(r["tick"], r["url"]) for r in views.select("tick", "url").collect()]
    last = max(t for t, _ in ticks)
    first = {}
    for t, u in ticks:
        first[u] = min(first.get(u, t), t)
    want = {}
    for e in range(2, -(-last // 2) * 2 + 1, 2):
        for u, f in first.items():
            if f <= e:
                want[(e, u)] = sum(1 for t, x in ticks if x == u and e - 9 <= t <= e)
    got = {(r[0], r[1]): r[2] for r in clickstream.window_incremental(views).collect()}
    assert got == want


def _article_model(arts, iters, keep_value):
    titles = sorted({a for a, _ in arts})
    n = len(arts)
    links = {a: l for a, l in arts}
    rank = {t: 1.0 / n for t in titles}
    for _ in range(iters):
        recv = defaultdict(float)
        got = set()
        for a, l in arts:
            for d in l:
                if d in rank:
                    recv[d] += rank[a] / len(links[a])
                    got.add(d)
        if keep_value:
            rank = {t: (0.15 / n + 0.85 * recv[t]) if t in got else rank[t] for t in titles}
        else:
            rank = {t: 0.15 / n + 0.85 * recv[t] for t in titles}
    return rank


def test_full_batch_logistic_replays(spark, data_dir):
    pts = spark.read.parquet(f"{data_dir}/sf0.001/points.parquet")
    rows = [r for r in pts.collect() if r["features"] is not None and len(r["features"]) == 8
            and r["label"] in (0.0, 1.0)]
    x = np.array([r["features"] for r in rows])
    y = np.array([2 * r["label"] - 1 for r in rows])
    w = np.zeros(8)
    with np.errstate(over="ignore"):  # exp of large margins saturates to 0 or 1
        for _ in range(5):
            m = y * (x @ w)
            w = w - ((1 / (1 + np.exp(-m)) - 1) * y) @ x
    got = {r["name"]: r["value"] for r in ml.logistic_full_batch(pts, on_invalid="drop").collect()}
    assert all(abs(got[f"w{i}"] - w[i]) <= 1e-6 * max(1.0, abs(w[i])) for i in range(8))
