"""Physical-plan properties that matter at scale: scans read only the needed
columns, filters reach the scan, expression jobs stay in the JVM, and no job
pairs all rows of two inputs."""

import re

import pytest

from tessera.plans import cellular, clickstream, logs, reports, text

JVM_ONLY = [
    cellular.failure_counts_job, cellular.handover_matrix_job, cellular.active_load_job,
    cellular.neighbor_flows_job, cellular.duration_quantiles_job, cellular.approx_count_by_key_job,
    clickstream.window_incremental_job, clickstream.running_state_job, clickstream.trending_tags_job,
    clickstream.heavy_hitters_job, clickstream.distinct_sketch_job, text.sampling_sweep_job,
    logs.log_usage_job, reports.ratings_latest_job, reports.user_activity_job,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_expression_jobs_stay_in_the_jvm_and_pair_nothing(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas", plan)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(cellular.failure_counts_job(spark, f"{data_dir}/sf0.001"))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(len(s.split(",")) == 2 for s in schemas)


def test_tick_slices_push_time_filters_to_the_scan(spark, data_dir):
    plan = _plan(clickstream.slice_job(spark, f"{data_dir}/sf0.001"))
    assert re.search(r"PushedFilters: \[[^\n]*GreaterThanOrEqual\(arrival_time", plan)


def test_top_k_lists_limit_each_partition_before_the_final_sort(spark, data_dir):
    plan = _plan(text.top_words_job(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in plan or "WindowGroupLimit" in plan
    sweep = _plan(text.sampling_sweep_job(spark, f"{data_dir}/sf0.001"))
    assert sweep.count("TakeOrderedAndProject") == 10
