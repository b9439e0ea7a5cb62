"""Test charts and signals on boundary cases with hand-calculated expected values."""

import math
from datetime import date

import pytest

from candlemill.analytics import charts, corporate_actions, risk, signals, watchlists
from candlemill.models.staging import last_date
from tests.support import (
    assert_same_rows,
    make_bar,
    day,
    input_table,
    price,
    series,
    stored,
)


@pytest.fixture
def bars(spark):
    return lambda *rows: input_table(spark, "raw_prices", stored(rows))


def test_close_series_clamps_range_cutoff_to_month_end(bars):
    dates = date(2023, 12, 31), date(2024, 2, 29), date(2024, 3, 1), date(2024, 3, 31)
    year_old_bar = make_bar("OLD", date(2023, 3, 31), 9)
    df = bars(
        *(make_bar("A", bar_date, n) for n, bar_date in enumerate(dates)), year_old_bar
    )
    result = charts.build_close_series(df, last_date(df)).collect()
    assert {(row.range_name, row.ticker): row.closes for row in result} == {
        ("1M", "A"): [2, 3],
        ("3M", "A"): [1, 2, 3],
        ("6M", "A"): [0, 1, 2, 3],
        ("1Y", "A"): [0, 1, 2, 3],
        ("ALL", "A"): [0, 1, 2, 3],
        ("ALL", "OLD"): [9],
    }


def test_volume_shares_handle_int64_overflow_and_zero_total(bars):
    volumes = {
        ("A", 0): 3 * 2**61,
        ("B", 0): 2**61,
        ("C", 0): None,
        ("A", 1): 5,
        ("B", 1): -5,
    }
    df = bars(*(make_bar(*key, 1, volume=volume) for key, volume in volumes.items()))
    assert_same_rows(
        charts.compute_volume_shares(df)
        .select("ticker", "total_volume", "volume_share")
        .collect(),
        [
            ("A", 2**63, 0.75),
            ("B", 2**63, 0.25),
            ("C", 2**63, 0.0),
            ("A", 0, None),
            ("B", 0, None),
        ],
    )


def test_sma_overlay_rounds_half_up_and_drops_oldest_bar_from_window(spark, bars):
    entries = [(1, "a"), (1, " A"), (2, "A"), (2, "UNKNOWN")]
    watchlists_df = input_table(
        spark, "watchlists", [{"watchlist_id": n, "ticker": t} for n, t in entries]
    )
    bars_df = bars(*series("A", [1.0015] + [1] * 30), *series("UNWATCHED", [1]))
    overlay = (
        watchlists.build_sma_overlay(bars_df, watchlists_df).orderBy("date").collect()
    )
    assert len(overlay) == 31
    assert [row[3:] for row in overlay[-3:]] == [
        (price(1.0001), False, 2),
        (price(1.0001), True, 2),
        (1, True, 2),
    ]


def test_range_ending_on_leap_day_is_rebased_to_its_first_bar(bars):
    closes = {
        date(2022, 2, 28): 0,
        date(2023, 2, 28): 4,
        date(2023, 3, 1): 3,
        date(2024, 2, 29): 2,
    }
    df = bars(*(make_bar("A", *entry) for entry in closes.items()))
    latest = (
        charts.build_rebased_series(df, last_date(df))
        .filter("date = '2024-02-29'")
        .collect()
    )
    performance_by_range = {row.range_name: row.indexed_performance for row in latest}
    assert performance_by_range == {"1Y": price(66.6667), "2Y": 50, "ALL": None}


def test_equal_moving_averages_do_not_signal_until_they_cross(bars):
    # The short SMA falls below the long SMA on bar 30, and both equal 10 on bar 31.
    initial_closes = [10] * 29 + [9, 11]
    df = bars(
        *series("CROSS", [*initial_closes, 31]), *series("TOUCH", [*initial_closes, 9])
    )
    expected = ("CROSS", day(31), "bullish", 31, 13, price(10.7))
    assert signals.detect_crossovers(df).collect() == [expected]


def test_wide_range_threshold_is_three_times_trailing_30_bar_mean(bars):
    ranges = {
        "ON": [1] * 30 + [3],
        "BELOW": [1] * 30 + [2.9999],
        "YOUNG": [1] * 29 + [-1, 9],
    }
    rows = (
        make_bar(t, n, 1, low=0, high=w)
        for t, widths in ranges.items()
        for n, w in enumerate(widths)
    )
    assert signals.detect_wide_range_bars(bars(*rows)).collect() == [
        ("ON", day(30), 3, 1.0, 3.0)
    ]


def test_volatility_ranking_allows_ties_and_uses_last_30_returns(bars):
    closes = {"A": [100, 110, 99], "B": [10, 9, 9.9], "CALM": [1] + [5] * 31}
    closes |= {"NEW": [1, 2], "ONE": [1]}
    ranking_df = risk.rank_by_volatility(
        bars(*(b for t in closes for b in series(t, closes[t])))
    )
    volatility = round(math.sqrt(200 * 252), 6)
    assert_same_rows(
        ranking_df.drop("date").collect(),
        [
            ("A", 2, volatility, 1),
            ("B", 2, volatility, 1),
            ("CALM", 30, 0.0, 3),
            ("NEW", 1, None, 4),
        ],
    )


def test_max_drawdown_breaks_ties_by_earliest_date(bars):
    df = bars(*series("A", [10, 9, 10, 5, 10, 20, 10]), *series("UP", [1, 0, 2]))
    assert sorted(risk.compute_max_drawdowns(df).collect()) == [
        ("A", 50.0, day(0), day(3), day(4)),
        ("UP", 0.0, None, None, None),
    ]


def test_continuous_history_adjusts_for_rename_split_and_dividend(spark, bars):
    events = [
        {"ticker": "old", "ex_date": day(1), "kind": "rename", "new_ticker": "NEW"},
        {"ticker": "NEW", "ex_date": day(2), "kind": "split", "amount": price(2)},
        {"ticker": "NEW", "ex_date": day(3), "kind": "dividend", "amount": price(5)},
        {"ticker": "NEW", "ex_date": day(4), "kind": "split", "amount": price(9)},
    ]
    action_rows = [event | {"action_id": n} for n, event in enumerate(events)]
    actions_df = input_table(spark, "corporate_actions", action_rows * 2)
    bars_df = bars(*series("OLD", [80, 7]), *series("NEW", [100, 50, 54], start=1))
    assert_same_rows(
        corporate_actions.build_continuous_histories(bars_df, actions_df)
        .drop("close")
        .collect(),
        [
            ("NEW", day(0), "OLD", 36.0, 100.0),
            ("NEW", day(1), "NEW", 45.0, 125.0),
            ("NEW", day(2), "NEW", 45.0, 125.0),
            ("NEW", day(3), "NEW", 54.0, 150.0),
            ("OLD", day(1), "OLD", 7.0, 100.0),
        ],
    )
