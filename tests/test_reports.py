"""Network and site reports against their reference SQL, and how they are planned."""

import pytest

from pyspark.sql import functions as F

from tessera.operators.relational import spread_join
from tessera.plans import network_reports, site_reports
from tessera.session import read_table
from tests.helpers import bag, sql_bag

CASES = [
    (network_reports.station_report_job, network_reports.STATION_REPORT_SQL),
    (network_reports.neighbor_audit_job, network_reports.NEIGHBOR_AUDIT_SQL),
    (network_reports.bler_totals_job, network_reports.BLER_TOTALS_SQL),
    (network_reports.incident_activity_job, network_reports.INCIDENT_ACTIVITY_SQL),
    (site_reports.slow_deliveries_job, site_reports.SLOW_DELIVERIES_SQL),
    (site_reports.day_change_job, site_reports.DAY_CHANGE_SQL),
    (site_reports.posts_beside_views_job, site_reports.POSTS_BESIDE_VIEWS_SQL),
    (site_reports.last_view_before_post_job, site_reports.LAST_VIEW_SQL),
    (site_reports.longest_delays_job, site_reports.LONGEST_DELAYS_SQL),
    (site_reports.status_frequencies_job, site_reports.STATUS_FREQUENCIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, folder, job, sql):
    path = f"{data_dir}/{folder}"
    assert bag(job(spark, path).collect()) == sql_bag(path, sql)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_days_with_an_incident_are_read(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    stored = network_reports.write_records_by_start(read_table(spark, folder, "call_records"), f"{scratch}/records")
    found = network_reports.incident_activity(stored, read_table(spark, folder, "page_views"))
    assert "dynamicpruning" in plan_of(found)
    found.collect()
    scan = next(line for line in plan_of(found).splitlines() if "dynamicpruning" in line)
    assert "file_day" in scan.split("PartitionFilters")[1]


def test_matching_shards_are_merged_without_a_shuffle(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    posts, views = read_table(spark, folder, "posts"), read_table(spark, folder, "page_views")
    found = {}
    for shards in (3, 8):
        merged = site_reports.last_view_before_post(posts, views, f"{scratch}/{shards}", shards)
        assert "Exchange" not in plan_of(merged)
        found[shards] = bag(merged.collect())
    assert found[3] == found[8] == sql_bag(folder, site_reports.LAST_VIEW_SQL)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_spread_join_equals_a_direct_join(spark, how):
    # Made-up rows: key 1 and the null key are hot, key 9 has no partner.
    left = spark.range(3000).select(F.when(F.col("id") % 3 == 0, None).when(F.col("id") % 3 == 1, 1).otherwise(F.col("id") % 10).cast("int").alias("k"),
                                    F.lit("b").alias("b"), (F.col("id") % 50).alias("v"))
    right = spark.createDataFrame([(None, "x"), (1, "y"), (1, "z"), (2, None), (77, "w")], "k int, w string")
    direct = left.alias("l").join(right.alias("r"), F.col("l.k").eqNullSafe(F.col("r.k")), how).select("l.k", "b", "v", "w")
    spread = spread_join(left, right, ["k"], how, rows_per_piece=100)
    assert bag(spread.collect()) == bag(direct.collect())
    with pytest.raises(ValueError):
        spread_join(left, right, ["k"], "full")
