"""Each job against its DuckDB statement, on the regular and the odd tables."""

import os

import pytest

from brook.plans import counters, edits, exports, fraud, lists, messages, meters, people, reports, sales, transactions
from brook.streaming import replays
from tests.compare import assert_same_rows, duck
from tests.conftest import data_root

CASES = [
    (sales.group_sum_from_tables, sales.GROUP_SUM_SQL),
    (sales.month_category_totals_from_tables, sales.MONTH_CATEGORY_TOTALS_SQL),
    (sales.running_sum_from_tables, sales.RUNNING_SUM_SQL),
    (sales.running_count_from_tables, sales.RUNNING_COUNT_SQL),
    (sales.running_min_from_tables, sales.RUNNING_MIN_SQL),
    (sales.running_max_from_tables, sales.RUNNING_MAX_SQL),
    (sales.running_min_by_from_tables, sales.RUNNING_MIN_BY_SQL),
    (sales.running_max_by_from_tables, sales.RUNNING_MAX_BY_SQL),
    (sales.running_reduce_from_tables, sales.RUNNING_REDUCE_SQL),
    (sales.running_fold_from_tables, sales.RUNNING_FOLD_SQL),
    (sales.running_avg_from_tables, sales.RUNNING_AVG_SQL),
    (sales.running_inverse_ratio_from_tables, sales.RUNNING_INVERSE_RATIO_SQL),
    (sales.running_scaled_avg_from_tables, sales.RUNNING_SCALED_AVG_SQL),
    (sales.count_trigger_cumulative_from_tables, sales.COUNT_TRIGGER_CUMULATIVE_SQL),
    (sales.count_trigger_evict_from_tables, sales.COUNT_TRIGGER_EVICT_SQL),
    (sales.window_tumbling_keyed_from_tables, sales.WINDOW_TUMBLING_KEYED_SQL),
    (sales.window_sliding_keyed_from_tables, sales.WINDOW_SLIDING_KEYED_SQL),
    (replays.sales_windows_stream_from_tables, sales.SALES_WINDOWS_SQL),
    (replays.sales_running_stream_from_tables, sales.SALES_RUNNING_SQL),
    (replays.sales_count_triggers_stream_from_tables, sales.SALES_COUNT_TRIGGERS_SQL),
    (replays.meter_event_windows_stream_from_tables, meters.EVENT_WINDOWS_BY_PERIOD_SQL),
    (replays.fraud_alerts_stream_from_tables, fraud.FRAUD_ALERTS_SQL),
    (replays.fraud_watch_lists_live_from_tables, fraud.WATCH_LISTS_SQL),
    (sales.window_session_keyed_from_tables, sales.WINDOW_SESSION_KEYED_SQL),
    (transactions.txn_feed_ingest_from_tables, transactions.TXN_FEED_INGEST_SQL),
    (transactions.customer_daily_spend_from_tables, transactions.CUSTOMER_DAILY_SPEND_SQL),
    (transactions.city_hourly_volume_from_tables, transactions.CITY_HOURLY_VOLUME_SQL),
    (transactions.txn_resend_report_from_tables, transactions.TXN_RESEND_REPORT_SQL),
    (transactions.key_with_payload_from_tables, transactions.KEY_WITH_PAYLOAD_SQL),
    (fraud.fraud_alarmed_customer_from_tables, fraud.FRAUD_ALARMED_CUSTOMER_SQL),
    (fraud.fraud_lost_card_from_tables, fraud.FRAUD_LOST_CARD_SQL),
    (fraud.fraud_velocity_from_tables, fraud.FRAUD_VELOCITY_SQL),
    (fraud.fraud_velocity_sliding_from_tables, fraud.FRAUD_VELOCITY_SLIDING_SQL),
    (fraud.running_change_count_from_tables, fraud.RUNNING_CHANGE_COUNT_SQL),
    (fraud.fraud_city_change_from_tables, fraud.FRAUD_CITY_CHANGE_SQL),
    (fraud.fraud_alerts_from_tables, fraud.FRAUD_ALERTS_SQL),
    (fraud.lookup_as_of_arrival_from_tables, fraud.LOOKUP_AS_OF_ARRIVAL_SQL),
    (fraud.alert_counts_daily_from_tables, fraud.ALERT_COUNTS_DAILY_SQL),
    (messages.filter_not_null_from_tables, messages.FILTER_NOT_NULL_SQL),
    (messages.filter_prefix_from_tables, messages.FILTER_PREFIX_SQL),
    (messages.project_with_constant_from_tables, messages.PROJECT_WITH_CONSTANT_SQL),
    (messages.prefix_line_count_from_tables, messages.PREFIX_LINE_COUNT_SQL),
    (messages.tokenize_nonempty_from_tables, messages.TOKENIZE_NONEMPTY_SQL),
    (messages.word_count_total_from_tables, messages.WORD_COUNT_TOTAL_SQL),
    (messages.word_count_windowed_from_tables, messages.WORD_COUNT_WINDOWED_SQL),
    (meters.watermark_ascending_from_tables, meters.WATERMARK_ASCENDING_SQL),
    (meters.late_rows_dropped_from_tables, meters.LATE_ROWS_DROPPED_SQL),
    (meters.late_tick_share_hourly_from_tables, meters.LATE_TICK_SHARE_HOURLY_SQL),
    (meters.window_tumbling_all_event_from_tables, meters.WINDOW_TUMBLING_ALL_EVENT_SQL),
    (meters.window_sliding_all_event_from_tables, meters.WINDOW_SLIDING_ALL_EVENT_SQL),
    (meters.window_tumbling_all_arrival_from_tables, meters.WINDOW_TUMBLING_ALL_ARRIVAL_SQL),
    (meters.meter_minute_stats_from_tables, meters.METER_MINUTE_STATS_SQL),
    (counters.split_labels_from_tables, counters.SPLIT_LABELS_SQL),
    (counters.select_route_from_tables, counters.SELECT_ROUTE_SQL),
    (counters.filter_compare_from_tables, counters.FILTER_COMPARE_SQL),
    (counters.count_batch_sum_from_tables, counters.COUNT_BATCH_SUM_SQL),
    (people.join_inner_from_tables, people.JOIN_INNER_SQL),
    (people.join_left_from_tables, people.JOIN_LEFT_SQL),
    (people.join_right_from_tables, people.JOIN_RIGHT_SQL),
    (people.join_full_from_tables, people.JOIN_FULL_SQL),
    (people.join_sort_merge_from_tables, people.JOIN_RIGHT_SQL),
    (people.lookup_broadcast_from_tables, people.LOOKUP_BROADCAST_SQL),
    (people.table_filter_select_from_tables, people.TABLE_FILTER_SELECT_SQL),
    (people.table_sql_from_tables, people.TABLE_SQL_SQL),
    (edits.edit_feed_log_from_tables, edits.EDIT_FEED_LOG_SQL),
    (edits.editor_sessions_from_tables, edits.EDITOR_SESSIONS_SQL),
    (edits.edit_hourly_volume_from_tables, edits.EDIT_HOURLY_VOLUME_SQL),
    (lists.alarm_list_upsert_from_tables, lists.ALARM_LIST_UPSERT_SQL),
    (lists.lost_card_upsert_from_tables, lists.LOST_CARD_UPSERT_SQL),
    (lists.lost_card_records_from_tables, lists.LOST_CARD_RECORDS_SQL),
    (lists.profit_feed_merge_from_tables, lists.PROFIT_FEED_MERGE_SQL),
    (reports.fraud_velocity_backtest_from_tables, reports.FRAUD_VELOCITY_BACKTEST_SQL),
    (reports.gateway_quality_daily_from_tables, reports.GATEWAY_QUALITY_DAILY_SQL),
    (reports.lost_card_exposure_from_tables, reports.LOST_CARD_EXPOSURE_SQL),
    (reports.fraud_customer_report_from_tables, reports.FRAUD_CUSTOMER_REPORT_SQL),
    (reports.watch_list_near_misses_from_tables, reports.WATCH_LIST_NEAR_MISSES_SQL),
    (reports.meter_health_report_from_tables, reports.METER_HEALTH_REPORT_SQL),
    (reports.top_products_monthly_from_tables, reports.TOP_PRODUCTS_MONTHLY_SQL),
    (exports.sink_csv_from_tables, exports.SINK_CSV_SQL),
    (exports.sink_tuple_text_from_tables, people.SINK_TUPLE_TEXT_SQL),
    (replays.stream_line_count_from_tables, messages.LINE_COUNT_SQL),
    (replays.sink_rolling_text_from_tables, edits.SINK_ROLLING_TEXT_SQL),
]


def _id(case):
    return case[0].__name__.replace("_from_tables", "")


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("case", CASES, ids=_id)
def test_job_matches_sql(spark, case, folder):
    tables_dir = os.path.join(data_root(), folder)
    job, sql = case
    assert_same_rows(job(spark, tables_dir), duck(tables_dir), sql)
