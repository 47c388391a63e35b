"""Live log traffic and the outer join of streams, across restarts and with late rows."""

import datetime as dt
import random

import duckdb
import pytest

from tessera.plans import live_joins
from tessera.session import read_table
from tessera.streaming.runners import PAGE_VIEW_SCHEMA, POST_SCHEMA, read_landing
from tessera.streaming.table_source import TableRowsReader, stream_rows
from tests.helpers import bag, sql_bag


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(live_joins.log_traffic_job, live_joins.LOG_TRAFFIC_SQL),
                                     (live_joins.views_with_posts_job, live_joins.VIEWS_WITH_POSTS_SQL)], ids=["log_traffic", "views_with_posts"])
def test_job_matches_reference_sql(spark, data_dir, folder, job, sql):
    path = f"{data_dir}/{folder}"
    assert bag(job(spark, path).collect()) == sql_bag(path, sql)


def test_source_resumes_inside_a_file_and_takes_new_files(spark, data_dir, scratch):
    log = read_table(spark, f"{data_dir}/sf0.001", "access_log").select("file_name", "line")
    path, work = f"{scratch}/log.parquet", f"{scratch}/work"
    log.coalesce(1).write.parquet(path)
    for until in (7, 7, 50):
        live_joins.log_traffic(stream_rows(spark, path, live_joins.LOG_SCHEMA, until=until, rows_per_task=5), work)
    read = lambda name: spark.read.parquet(f"{work}/{name}")
    set_aside = read("set_aside").count()
    assert read("totals").agg({"requests": "sum"}).first()[0] + set_aside == 50
    # A later file may have any name, also one that sorts before those already read.
    log.limit(20).coalesce(1).write.mode("append").parquet(path)
    found = live_joins.log_traffic(stream_rows(spark, path, live_joins.LOG_SCHEMA), work)
    assert sum(r.requests for r in found.collect()) + read("set_aside").count() == log.count() + min(20, log.count())


def test_offsets_say_how_far_each_file_is_read(spark, scratch):
    spark.range(10).selectExpr("cast(id as string) as line").coalesce(1).write.parquet(f"{scratch}/t")
    reader = lambda **options: TableRowsReader(spark.range(0).selectExpr("'' as line").schema, {"path": f"{scratch}/t", **options})
    half, whole = reader(until="4").latestOffset(), reader().latestOffset()
    assert [*half.values()] == [4] and [*whole.values()] == [10]
    ranges = reader(rows_per_task="4").partitions(half, whole)
    assert [(r.first, r.last) for r in ranges] == [(4, 8), (8, 10)]
    assert [x for r in ranges for b in reader().read(r) for x in b["line"].to_pylist()] == [str(i) for i in range(4, 10)]
    assert reader().partitions(whole, whole) == []


def test_late_rows_still_find_their_partner(spark, scratch):
    """Made-up views and posts that land in shuffled order, at most half an hour late."""
    rng, start = random.Random(4), dt.datetime(2026, 3, 2, 4, 0, tzinfo=dt.timezone.utc)
    at = lambda: start + dt.timedelta(seconds=rng.randrange(4 * 3600))
    views = [(t, t, f"/{i}", 200, None, rng.choice([1, 2, 3, None])) for i, t in enumerate(at() for _ in range(600))]
    posts = [(i, at(), rng.choice([1, 2, 4]), "en", "x") for i in range(400)]
    tables = {"page_views": (views, PAGE_VIEW_SCHEMA, 1), "posts": (posts, POST_SCHEMA, 1)}
    folders = {}
    for name, (rows, schema, time) in tables.items():
        folders[name] = f"{scratch}/{name}.parquet"
        landed = sorted(rows, key=lambda r: r[time] + dt.timedelta(seconds=rng.randrange(1800)))
        for i in range(0, len(landed), 100):
            spark.createDataFrame(landed[i : i + 100], schema).coalesce(1).write.mode("append").parquet(folders[name])
    streams = [read_landing(spark, folders[name], tables[name][1], files_per_batch=1) for name in ("page_views", "posts")]
    found = live_joins.views_with_posts(*streams, f"{scratch}/work").collect()
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, folder in folders.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/*.parquet')")
    assert bag(found) == bag(con.execute(live_joins.VIEWS_WITH_POSTS_SQL).fetchall())
    assert any(r.post_id is None for r in found) and any(r.post_id is not None for r in found)
