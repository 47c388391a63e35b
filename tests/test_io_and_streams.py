"""Round trips through the file formats, the per-tick folder sink, stream runners
and the sketch and sampling laws."""

import os

from pyspark.sql import functions as F

from tessera.plans import clickstream, io_jobs, stream_jobs, text
from tessera.sources import files
from tessera.streaming.runners import PAGE_VIEW_SCHEMA, ingest, read_landing, run_stateful, write_tick_folders
from tessera.streaming.ticks import last_tick, tick_end_millis, with_tick
from tests.helpers import bag


def _sf(data_dir):
    return f"{data_dir}/sf0.001"


def test_text_and_columnar_round_trips(spark, data_dir, scratch):
    lines = spark.read.parquet(f"{_sf(data_dir)}/call_lines.parquet")
    back = files.text_roundtrip(lines, f"{scratch}/text")
    strip = [(r[0].rstrip("\r"),) for r in lines.select("line").collect()]
    assert bag([(r[0].rstrip("\r"),) for r in back.collect()]) == bag(strip)
    stations = spark.read.parquet(f"{_sf(data_dir)}/stations.parquet")
    assert bag(files.columnar_roundtrip(stations, f"{scratch}/cols").collect()) == bag(stations.collect())


def test_labeled_points_and_key_value_round_trips(spark, data_dir):
    pts = spark.read.parquet(f"{_sf(data_dir)}/points.parquet").where("features is not null")
    back = io_jobs.labeled_points_job(spark, _sf(data_dir))
    assert sorted(map(tuple, back.collect())) == sorted((r["label"], r["features"]) for r in pts.collect())
    kv = io_jobs.keyvalue_roundtrip_job(spark, _sf(data_dir))
    assert kv.count() > 0 and kv.where(~F.col("value").rlike("^[0-9]+:[0-9]+$")).count() == 0


def test_pipe_cuts_fields_and_keeps_repeats(spark, data_dir):
    out = io_jobs.pipe_fields_job(spark, _sf(data_dir)).collect()
    lines = spark.read.parquet(f"{_sf(data_dir)}/call_lines.parquet").collect()
    want = []
    for r in lines:
        f = r["line"].split(";")
        want.append((f[17] if len(f) > 17 else "", f[20] if len(f) > 20 else ""))
    assert sorted(map(tuple, out)) == sorted(want)


def test_tick_folders_hold_each_tick_and_reruns_replace(spark, scratch):
    rows = [("2026-03-02 04:00:30", "/a"), ("2026-03-02 04:00:50", "/b"), ("2026-03-02 04:03:10", "/a")]
    df = spark.createDataFrame(rows, "arrival_time string, url string").withColumn(
        "arrival_time", F.to_timestamp("arrival_time"))
    ticked = with_tick(df, "arrival_time")
    out = f"{scratch}/ticks"
    summary = {r["tick"]: (r["folder"], r["rows"]) for r in write_tick_folders(ticked, out, 4).collect()}
    end1 = spark.range(1).select(tick_end_millis(F.lit(1))).head()[0]
    assert summary[1] == (f"views-{end1}", 2) and summary[2][1] == 0 and summary[4][1] == 1
    assert sorted(os.listdir(out)) == sorted(f for f, _ in summary.values())
    assert spark.read.parquet(f"{out}/{summary[1][0]}").count() == 2
    write_tick_folders(ticked.where("url = '/a'"), out, 4)
    assert spark.read.parquet(f"{out}/{summary[1][0]}").count() == 1


def test_ingest_and_stateful_runs_resume_without_loss(spark, data_dir, scratch):
    views = with_tick(spark.read.parquet(f"{_sf(data_dir)}/page_views.parquet"), "arrival_time")
    last = last_tick(views)
    land = f"{scratch}/landing"
    views.where(F.col("tick") <= last // 2).write.partitionBy("tick").parquet(f"{land}/a")
    args = (land, f"{scratch}/table", f"{scratch}/quarantine", f"{scratch}/ck")
    ingest(spark, *args)
    counts = run_stateful(read_landing(spark, land, PAGE_VIEW_SCHEMA),
                          lambda s: s.groupBy("url").count(), f"{scratch}/out", f"{scratch}/ck2")
    views.where(F.col("tick") > last // 2).write.partitionBy("tick").parquet(f"{land}/b")
    table = ingest(spark, *args)
    counts = run_stateful(read_landing(spark, land, PAGE_VIEW_SCHEMA),
                          lambda s: s.groupBy("url").count(), f"{scratch}/out", f"{scratch}/ck2")
    valid = views.where("user_id is not null and status between 100 and 599").drop("tick")
    assert bag(table.drop("view_date").collect()) == bag(valid.collect())
    assert spark.read.parquet(f"{scratch}/quarantine").count() == views.count() - valid.count()
    assert bag(counts.collect()) == bag(views.groupBy("url").count().collect())


def test_sampled_top_words_equal_exact_at_full_rate(spark, data_dir):
    docs = spark.read.parquet(f"{_sf(data_dir)}/documents.parquet")
    assert text.top_words_sampled(docs, 10, 1.0).collect() == text.top_words(docs, 10).collect()
    sweep = text.sampling_sweep(docs)
    assert sweep.count() == 252
    assert sweep.where("rate = 1.0 and error != 0").count() == 0
    assert sweep.where("error < 0 or error > 1").count() == 0


def test_sketches_stay_within_their_bounds(spark, data_dir):
    posts = clickstream.ticked_posts(spark, f"{data_dir}/sf0.01")
    for r in clickstream.distinct_sketch(posts).collect():
        assert abs(r["approx_users"] - r["exact_users"]) <= 0.05 * r["exact_users"] + 2
    hh = clickstream.heavy_hitters(posts)
    exact = posts.groupBy("tick", "user_id").count().union(
        posts.groupBy("user_id").count().select(F.lit(None).cast("bigint"), "user_id", "count"))
    sizes = {r[0]: r[1] for r in posts.groupBy("tick").count().collect()}
    sizes[None] = posts.count()
    truth = {(r[0], r[1]): r[2] for r in exact.collect()}
    for r in hh.where("method = 'sketch'").collect():
        true = truth[(r["tick"], r["user_id"])]
        assert true <= r["count"] <= true + 0.01 * sizes[r["tick"]]


def test_ingest_reads_gzip_files_with_names_and_quarantines(spark, scratch):
    import gzip

    from tessera.plans.cellular import ingest
    from tessera.sources.records import read_text_with_names

    good = ";".join(["x"] * 6 + ["16", "1772424000000"] + [""] * 9 + ["001010000000001"] + ["", ""]
                    + ["001:001:0a1f3:01"] + [""] * 123)
    assert len(good.split(";")) == 144
    folder = f"{scratch}/raw"
    os.makedirs(folder)
    # Made-up record lines: one good line ending in a carriage return, one cut short, one blank.
    with gzip.open(f"{folder}/2026-03-02.00-15.-0400.MMEpcmd.gz", "wt") as f:
        f.write(good + "\r\n" + "1;2;3\n" + "\n")
    lines = read_text_with_names(spark, folder)
    out = ingest(lines, f"{scratch}/out")
    rows = out.collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["file_name"], r["proc_id"], r["imsi"], r["cur_cell"]) == (
        "2026-03-02.00-15.-0400.MMEpcmd.gz", 16, "001010000000001", "001:001:0a1f3:01")
    assert r["dl_res_bler"] is None
    assert spark.read.parquet(f"{scratch}/out/quarantine").count() == 2
    assert os.listdir(f"{scratch}/out/records") and any(
        n.startswith("file_day=2026-03-02") for n in os.listdir(f"{scratch}/out/records"))


def test_tick_reports_run_unchanged_on_a_live_stream(spark, data_dir, scratch):
    views = with_tick(spark.read.parquet(f"{_sf(data_dir)}/page_views.parquet"), "arrival_time")
    land = f"{scratch}/live"
    views.drop("tick").repartition(4).write.parquet(land)
    live = with_tick(read_landing(spark, land, PAGE_VIEW_SCHEMA, files_per_batch=1), "arrival_time")
    out = run_stateful(live, clickstream.reduce_by_key, f"{scratch}/reduced", f"{scratch}/ck-reduced")
    assert bag(out.collect()) == bag(clickstream.reduce_by_key(views).collect())
    per_url = run_stateful(live, lambda s: clickstream.window_counts_by(s, "url", 10, 2, None),
                           f"{scratch}/windows", f"{scratch}/ck-windows")
    last = last_tick(views)
    want = clickstream.window_counts_by(views, "url", 10, 2, None).where(
        F.col("window_end_tick") <= -(-last // 2) * 2)
    assert bag(per_url.where(F.col("window_end_tick") <= -(-last // 2) * 2).collect()) == bag(want.collect())


def test_running_state_kept_in_streaming_state_equals_batch(spark, data_dir):
    folder = _sf(data_dir)
    live = stream_jobs.running_state_job(spark, folder)
    batch = clickstream.running_state_job(spark, folder)
    assert live.exceptAll(batch).count() == 0 and batch.exceptAll(live).count() == 0


def test_connector_messages_decode_to_typed_views(spark):
    from tessera.streaming.runners import decode_page_views

    # Made-up page-view messages: a good one, one with a bad status, one cut short.
    msgs = spark.createDataFrame([("/a\t200\t12345\t7",), ("/b\tx\t0\t8",), ("/c",)], "value string")
    got = sorted(map(tuple, decode_page_views(msgs).collect()), key=repr)
    assert got == sorted([("/a", 200, 12345, 7), ("/b", None, 0, 8), ("/c", None, None, None)], key=repr)


def test_streamed_tables_stored_as_folders_with_late_ticks(spark, data_dir, scratch):
    """Every file holds rows of all ticks and is a micro-batch, so most ticks arrive late too."""
    for name in ("page_views", "posts"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    live = stream_jobs.running_state(spark, scratch, files_per_batch=1)
    batch = clickstream.running_state_job(spark, scratch).select(live.columns)
    assert live.count() == batch.count() > 0 and live.exceptAll(batch).isEmpty()
    words = stream_jobs.live_word_count(spark, scratch, files_per_batch=1)
    whole = stream_jobs.live_word_count_job(spark, f"{data_dir}/sf0.001").select(words.columns)
    assert words.count() == whole.count() > 0 and words.exceptAll(whole).isEmpty()
