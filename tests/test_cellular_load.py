"""Active load, neighbour flows and the chunked incremental load, checked against a
direct set-based model of the definition."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from tessera.functions import file_start_local, station_id
from tessera.plans.cellular import active_load, neighbor_flows
from tessera.streaming.load_chunks import incremental_load

RECORD_SCHEMA = "file_name string, cur_cell string, imsi string, start_time bigint, proc_id int"
T0 = dt.datetime(2026, 3, 2, 4, 0)


def _file(i: int) -> str:
    t = dt.datetime(2026, 3, 2, 0, 0) + dt.timedelta(minutes=15 * i)
    return t.strftime("%Y-%m-%d.%H-%M.-0400.MMEpcmd.gz")


def _cell(hexid: str) -> str:
    return f"001:001:{hexid}:01"


def _fixture(spark):
    rows = [(0, "0000a", "u1", 1), (0, "0000a", "u2", 1), (2, "0000a", "u1", 11), (3, "0000a", "u2", 16),
            (3, "0000b", "u1", 45)]
    return spark.createDataFrame([(_file(i), _cell(s), u, 1000 * i, p) for i, s, u, p in rows], RECORD_SCHEMA)


def _load_map(df):
    return {(r["station_id"], r["interval_start"]): r["load"] for r in df.collect()}


def test_load_fixture(spark):
    got = _load_map(active_load(_fixture(spark)))
    at = [T0 + dt.timedelta(minutes=15 * i) for i in range(4)]
    assert [got[(10, t)] for t in at] == [2, 2, 2, 1]
    assert got == {**{(10, t): v for t, v in zip(at, [2, 2, 2, 1])}, (11, at[3]): 1}


def test_neighbor_flow_fixture(spark):
    stations = spark.createDataFrame([("0000a", ["0000b"]), ("0000b", ["0000a"])], "station_hex string, neighbors array<string>")
    rows = {(r["station_id"], r["neighbor_id"], r["interval_start"]): (r["inflow"], r["outflow"])
            for r in neighbor_flows(_fixture(spark), stations).collect()}
    t3 = T0 + dt.timedelta(minutes=45)
    assert rows[(10, 11, t3)] == (0, 1)
    assert (11, 10, t3) not in rows  # interval 3 is station B's first


def brute_force_load(rows):
    """Walk each station's intervals with explicit subscriber sets."""
    per = defaultdict(lambda: defaultdict(dict))
    for r in rows:
        s, u, t, start, proc = r
        key = (start, -1 if proc is None else proc)
        cur = per[s][t].get(u)
        if cur is None or key > cur[0]:
            per[s][t][u] = (key, proc)
    out = {}
    for s, by_t in per.items():
        t, last = min(by_t), max(by_t)
        carried = set()
        while t <= last:
            recs = by_t.get(t, {})
            ended = {u for u, (_, p) in recs.items() if p in (11, 3)}
            present = carried | set(recs)
            out[(s, t)] = len(present)
            carried = present - ended
            t += dt.timedelta(minutes=15)
    return out


def _rows_for_model(records):
    df = records.select(station_id("cur_cell").alias("s"), "imsi", file_start_local("file_name").alias("t"),
                        "start_time", "proc_id").where(
        F.col("s").isNotNull() & F.col("imsi").isNotNull() & F.col("start_time").isNotNull()
        & F.col("t").isNotNull())
    return [tuple(r) for r in df.collect()]


def test_active_load_matches_set_model_on_odd_rows(spark, data_dir):
    records = spark.read.parquet(f"{data_dir}/odd/call_records.parquet")
    assert _load_map(active_load(records)) == brute_force_load(_rows_for_model(records))


def test_incremental_load_equals_one_shot_with_stops(spark, scratch):
    rows = []
    for i in range(12):
        for s in ("0000a", "0000b", "0000c"):
            for u in range(4):
                if (i + u) % 3 == 0 or (i * u) % 5 == 1:
                    proc = 11 if (i + u + len(s)) % 4 == 0 else (3 if (i * u) % 7 == 3 else 16)
                    rows.append((_file(i), _cell(s), f"u{u}", 1000 * i + u, proc))
    rows.append((_file(5), _cell("0000a"), "u9", None, 1))      # no start time: ignored
    rows.append((_file(6), "", "u9", 5, 1))                       # no station: ignored
    rows.append(rows[0])                                          # a repeated row
    records = spark.createDataFrame(rows, RECORD_SCHEMA)
    expected = _load_map(active_load(records))
    for chunk in (1, 2, 5):
        work = f"{scratch}/chunks-{chunk}"
        partial = incremental_load(spark, records, work, chunk, max_chunks=2)
        assert partial.count() > 0
        final = incremental_load(spark, records, work, chunk)
        assert _load_map(final) == expected


def test_incremental_load_takes_in_files_that_arrive_between_runs(spark, scratch):
    def records(*intervals):
        return [(_file(i), _cell(s), f"u{(i * n) % 5}", 1000 * i + n, 11 if (i + n) % 4 == 0 else 16)
                for i in intervals for n, s in enumerate(("0000a", "0000b", "0000a"))]

    # Interval 8 starts at 02:00 -0400, which this name gives in another time zone.
    second = [("2026-03-02.01-00.-0500.MMEpcmd.gz", _cell("0000b"), "u9", 5, 1)]
    arrivals = [
        records(1, 2, 3, 4, 5, 6),      # the last chunk is part-filled
        records(7, 8, 9),               # later files
        records(0),                     # a file before all others
        second,                         # a second file of an interval already done
        records(13),                    # after a gap
    ]
    rows = []
    for arrived in arrivals:
        rows += arrived
        seen = spark.createDataFrame(rows, RECORD_SCHEMA)
        stored = incremental_load(spark, seen, f"{scratch}/arrivals").collect()
        assert len(stored) == len({(r["station_id"], r["interval_start"]) for r in stored})
        assert {(r["station_id"], r["interval_start"]): r["load"] for r in stored} == _load_map(active_load(seen))
