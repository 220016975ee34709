"""Each query against its DuckDB restatement, on the sf0.01 tables and on the odd tables."""

import pytest

from tests.helpers import assert_same, duck
from tickline.plans import screens
from tickline.plans import quotes
from tickline.plans import jobs, upkeep


SCREEN_CASES = {
    "bar_moves": (screens.bar_moves, screens.BAR_MOVES_SQL),
    "screen_feature_table": (screens.screen_feature_table, screens.SCREEN_FEATURE_TABLE_SQL),
    "preview_screen": (screens.preview_screen, screens.PREVIEW_SCREEN_SQL),
    "daily_top_movers": (screens.daily_top_movers, screens.DAILY_TOP_MOVERS_SQL),
    "screen_threshold_sweep": (screens.screen_threshold_sweep, screens.SCREEN_THRESHOLD_SWEEP_SQL),
    "quarterly_growth_screen": (screens.quarterly_growth_screen, screens.QUARTERLY_GROWTH_SCREEN_SQL),
    "screen_history_by_week": (screens.screen_history_by_week, screens.SCREEN_HISTORY_BY_WEEK_SQL),
    "screen_membership_changes": (screens.screen_membership_changes, screens.SCREEN_MEMBERSHIP_CHANGES_SQL),
    "screen_backtest_report_job": (screens.screen_backtest_report_job, screens.SCREEN_BACKTEST_REPORT_SQL),
    "screen_forward_returns": (screens.screen_forward_returns, screens.SCREEN_FORWARD_RETURNS_SQL),
}


@pytest.mark.parametrize("name", sorted(SCREEN_CASES))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_screen_query_matches_sql(spark, request, name, which):
    tables = request.getfixturevalue(which)
    fn, sql = SCREEN_CASES[name]
    assert_same(fn(spark, tables), duck(tables), sql)

PARTIAL_COLUMN_CASES = {
    "encode_poll_messages": (quotes.encode_poll_messages, quotes.ENCODE_POLL_MESSAGES_SQL, ["poll_id", "ticker", "time", "price"]),
    "encode_quotes_roundtrip": (quotes.encode_quotes_roundtrip, quotes.ENCODE_QUOTES_ROUNDTRIP_SQL, ["msg_id", "ticker", "time", "price"]),
}


@pytest.mark.parametrize("name", sorted(PARTIAL_COLUMN_CASES))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_message_rows_match_sql(spark, request, name, which):
    tables = request.getfixturevalue(which)
    fn, sql, cols = PARTIAL_COLUMN_CASES[name]
    assert_same(fn(spark, tables), duck(tables), sql, cols)


def test_watchlist_poll_matches_sql(spark, sf001):
    df = jobs.watchlist_quote_poll_job(spark, sf001)
    assert_same(df, duck(sf001), jobs.WATCHLIST_QUOTE_POLL_JOB_SQL, ["ticker", "time", "price"])


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_missed_quotes_match_sql_and_are_published_once(spark, request, scratch, which):
    tables, topic = request.getfixturevalue(which), f"{scratch}/topic"
    missing = upkeep.missed_quote_backfill_job(spark, tables, path=topic)
    assert_same(missing, duck(tables), upkeep.MISSED_QUOTE_BACKFILL_SQL, ["ticker", "time", "poll_time", "price"])
    assert missing.count() == spark.read.parquet(topic).count() > 0
    assert upkeep.missed_quote_backfill_job(spark, tables, path=topic).count() == 0
    assert spark.read.parquet(topic).count() == missing.count()
