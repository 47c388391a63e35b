"""Each job against its DuckDB reference SQL, on the sf0.01 tables and on the small
copy with nulls, repeated rows and repeated keys."""

import pytest

from tessera.plans import cellular, clickstream, logs, ml, reports, text
from tests.helpers import bag, sql_bag

CASES = [
    (text.top_words_job, text.TOP_WORDS_SQL),
    (text.word_count_job, text.WORD_COUNT_SQL),
    (reports.ratings_train_split_job, reports.RATINGS_TRAIN_SPLIT_SQL),
    (reports.ratings_latest_job, reports.RATINGS_LATEST_SQL),
    (reports.views_of_silent_users_job, reports.VIEWS_OF_SILENT_USERS_SQL),
    (reports.user_activity_job, reports.USER_ACTIVITY_SQL),
    (reports.top_posters_job, reports.TOP_POSTERS_SQL),
    (logs.log_parse_job, logs.LOG_PARSE_SQL),
    (logs.log_usage_job, logs.LOG_USAGE_SQL),
    (ml.feature_stats_job, ml.FEATURE_STATS_SQL),
    (ml.validate_labels_job, ml.VALIDATE_LABELS_SQL),
    (cellular.failure_counts_job, cellular.FAILURE_COUNTS_SQL),
    (cellular.handovers_job, cellular.HANDOVERS_SQL),
    (cellular.handover_matrix_job, cellular.HANDOVER_MATRIX_SQL),
    (cellular.link_distance_job, cellular.LINK_DISTANCE_SQL),
    (cellular.bler_by_station_job, cellular.BLER_BY_STATION_SQL),
    (cellular.duration_stats_job, cellular.DURATION_STATS_SQL),
    (cellular.duration_quantiles_job, cellular.DURATION_QUANTILES_SQL),
    (cellular.file_time_job, cellular.FILE_TIME_SQL),
    (cellular.station_census_job, cellular.STATION_CENSUS_SQL),
    (cellular.subscriber_history_job, cellular.SUBSCRIBER_HISTORY_SQL),
    (cellular.dedup_records_job, cellular.DEDUP_RECORDS_SQL),
    (cellular.subscriber_station_sets_job, cellular.SUBSCRIBER_STATION_SETS_SQL),
    (cellular.station_pairs_within_job, cellular.STATION_PAIRS_WITHIN_SQL),
    (cellular.ingest_job, cellular.CELL_INGEST_SQL),
    (cellular.approx_count_job, cellular.APPROX_COUNT_SQL),
    (cellular.approx_count_by_key_job, cellular.APPROX_COUNT_BY_KEY_SQL),
    (cellular.approx_progressive_job, cellular.APPROX_PROGRESSIVE_SQL),
    (clickstream.tick_counts_job, clickstream.TICK_COUNTS_SQL),
    (clickstream.reduce_by_key_job, clickstream.REDUCE_BY_KEY_SQL),
    (clickstream.window_count_job, clickstream.WINDOW_COUNT_SQL),
    (clickstream.window_gapped_job, clickstream.WINDOW_GAPPED_SQL),
    (clickstream.window_group_by_key_job, clickstream.WINDOW_GROUP_BY_KEY_SQL),
    (clickstream.slice_job, clickstream.SLICE_SQL),
    (clickstream.union_job, clickstream.UNION_SQL),
    (clickstream.same_batch_join_job, clickstream.SAME_BATCH_JOIN_SQL),
    (clickstream.same_batch_cogroup_job, clickstream.SAME_BATCH_COGROUP_SQL),
    (clickstream.grep_job, clickstream.GREP_SQL),
    (clickstream.watchlist_job, clickstream.WATCHLIST_SQL),
    (clickstream.page_counts_job, clickstream.PAGE_COUNTS_SQL),
    (clickstream.error_rate_job, clickstream.ERROR_RATE_SQL),
    (clickstream.active_users_job, clickstream.ACTIVE_USERS_SQL),
    (clickstream.trending_tags_job, clickstream.TRENDING_TAGS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, folder, job, sql):
    path = f"{data_dir}/{folder}"
    assert bag(job(spark, path).collect()) == sql_bag(path, sql)
