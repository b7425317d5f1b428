"""Each job against its DuckDB reference SQL on the sf0.01 tables and the odd-rows copy."""

import os

import pytest

from frames import assert_same_rows, duck_rows, spark_rows
from thermoflow.plans import custom_jobs as C
from thermoflow.plans import feed_jobs as F
from thermoflow.plans import line_jobs as L
from thermoflow.plans import merged_jobs as M
from thermoflow.plans import readings_jobs as R
from thermoflow.plans import report_jobs as P
from thermoflow.plans import topic_jobs as K
from thermoflow.plans import text_jobs as X

CASES = [
    (R.high_filter, R.HIGH_READINGS_SQL),
    (R.high_low_split, R.HIGH_LOW_OUTPUTS_SQL),
    (R.union_high_low, R.MERGED_HIGH_LOW_SQL),
    (R.connect_status, R.READING_STATUS_SQL),
    (R.readings_from_source, R.CANONICAL_READINGS_SQL),
    (R.rolling_temperature_sum, R.RUNNING_SUM_SQL),
    (R.rolling_reduce, R.ROLLING_REDUCE_SQL),
    (R.sensor_running_totals, R.SENSOR_TOTALS_SQL),
    (R.tumbling_min_readings, R.TEN_SECOND_MIN_SQL),
    (R.sliding_min_readings, R.SLIDING_15S_MIN_SQL),
    (R.tumbling_min_daily, R.DAILY_MIN_SQL),
    (R.sliding_min_3day, R.THREE_DAY_MIN_SQL),
    (R.window_min_drop_late, R.LATE_DROPPING_MIN_SQL),
    (R.jump_alert_readings, R.READING_JUMPS_SQL),
    (R.routed_outputs_write, R.READING_ROUTES_SQL),
    (R.redelivered_readings, R.REDELIVERED_READINGS_SQL),
    (L.ingest_reading_lines, L.TRIMMED_LINE_READINGS_SQL),
    (L.ingest_raw_id_readings, L.RAW_ID_LINE_READINGS_SQL),
    (L.freezing_split, L.FREEZING_ROUTES_SQL),
    (L.jump_alert, L.LINE_JUMPS_SQL),
    (L.jump_alert_zero_seed, L.LINE_JUMPS_ZERO_SEED_SQL),
    (L.arrival_window_min, L.ARRIVAL_WINDOW_MIN_SQL),
    (L.tumbling_min_ascending, L.ASCENDING_10S_MIN_SQL),
    (L.tumbling_min_periodic, L.PERIODIC_5S_MIN_SQL),
    (L.sliding_min_bounded, L.BOUNDED_SLIDING_MIN_SQL),
    (K.kafka_reading_ingest, K.TOPIC_INGEST_SQL),
    (K.kafka_jump_alert, K.TOPIC_JUMPS_SQL),
    (K.kafka_window_min, K.TOPIC_WINDOW_MIN_SQL),
    (M.merged_readings, M.MERGED_READINGS_SQL),
    (X.line_tokens, X.LINE_TOKENS_SQL),
    (X.batch_word_count, X.WORD_COUNTS_SQL),
    (X.word_count_latest, X.NONEMPTY_WORD_COUNTS_SQL),
    (X.stream_word_count, X.RUNNING_WORD_COUNTS_SQL),
    (C.keyed_state_fold, C.FOLDED_JUMPS_SQL),
    (M.reading_history_load, M.READING_HISTORY_SQL),
    (P.freezing_episodes, P.FREEZING_EPISODES_SQL),
    (P.sensor_outages, P.SENSOR_OUTAGES_SQL),
    (P.hourly_top_words, P.HOURLY_TOP_WORDS_SQL),
    (P.late_reading_report, P.LATE_READINGS_SQL),
    (F.sensor_current_state, F.CURRENT_STATE_SQL),
    (F.feed_agreement, F.FEED_AGREEMENT_SQL),
    (F.feed_health_report, F.FEED_HEALTH_SQL),
    (F.sensor_hourly_exposure, F.HOURLY_EXPOSURE_SQL),
    (F.published_min_corrections, F.MIN_CORRECTIONS_SQL),
]


def folders():
    root = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(root, "sf0.01")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    actual = spark_rows(job(spark, folder))
    expected = duck_rows(folder, sql)
    expected.columns = list(actual.columns)
    assert_same_rows(actual, expected)
