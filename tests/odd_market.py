"""A small synthetic market dataset covering edge cases and data quality issues."""

from datetime import datetime, time, timedelta

import numpy as np

from tests.support import (
    make_bar,
    day,
    frame,
    make_landing_file_row,
    price,
    series,
    stored,
)

TRADING_DAYS = [
    day(offset) for offset in range(545) if offset % 7 < 5 and offset not in (184, 359)
]
FETCHED_AT = datetime(2025, 6, 28, 2)
RUN_TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 6, 27, 2),
    datetime(2025, 6, 28, 2),
]

_REGULAR_TICKERS = (
    "ALDER",
    "BIRCH",
    "CEDAR",
    "ELM-B",
    "FIR",
    "HAZEL",
    "NA",
    "00731",
    "ÄSPE",
)


def tables() -> dict[str, list[dict]]:
    """Return the rows of every input table, keyed by table name."""
    histories = _generate_price_histories()
    return {
        "raw_prices": _make_raw_prices(histories),
        "bar_deliveries": _make_deliveries(histories),
        "vendor_frames": _make_vendor_frames(histories),
        "landing_files": landing_files(),
        "tracked_tickers": [
            {"ticker": ticker, "sector": ("wood", "leaf", None)[index % 3]}
            for index, ticker in enumerate(
                [*_REGULAR_TICKERS[:-1], "ZERO", "ONCE", "ABSENT", "fir"]
            )
        ],
        "watchlists": _make_watchlists(),
        "corporate_actions": _make_corporate_actions(),
        "market_calendar": [
            {"date": date, "is_open": date in TRADING_DAYS}
            for date in map(day, range(3, 600))
        ],
    }


def _generate_price_histories() -> dict[str, list[dict]]:
    """Generate random walks with missing days; the first few closely track one market factor."""
    rng = np.random.default_rng(7)
    market_returns = rng.normal(0, 0.02, len(TRADING_DAYS))
    histories = {}
    for index, ticker in enumerate(_REGULAR_TICKERS):
        idiosyncratic_returns = rng.normal(0, 0.005 * (index + 1), len(market_returns))
        closes = 50 * np.exp(np.cumsum(market_returns + idiosyncratic_returns))
        opens = closes * rng.normal(1, 0.03, len(market_returns))
        widths = rng.lognormal(-4, 0.8, len(market_returns))
        histories[ticker] = [
            make_bar(
                ticker,
                date,
                c,
                open=o,
                high=c * (1 + w),
                low=c * (1 - w),
                volume=int(1e6 * w),
            )
            for date, c, o, w in zip(TRADING_DAYS, closes, opens, widths)
            if rng.random() > 0.02 or date == TRADING_DAYS[-1]
        ]
    return histories


def _make_raw_prices(histories: dict[str, list[dict]]) -> list[dict]:
    last_date = TRADING_DAYS[-1]
    return stored(
        [
            *(row for rows in histories.values() for row in rows),
            # Returns identical to another ticker's, a constant price, and a constant growth rate.
            *(
                make_bar("TWICE", row["date"], 2 * row["close"])
                for row in histories["ALDER"]
            ),
            *(
                make_bar("FLAT", date, 5, high=5, low=5, volume=0)
                for date in TRADING_DAYS
            ),
            *(
                make_bar("STEADY", date, 100 * 1.001**n)
                for n, date in enumerate(TRADING_DAYS)
            ),
            # A price that varies overall but is constant where it overlaps with another ticker.
            *(
                make_bar("FROZEN", date, 1.2 ** min(n, 99))
                for n, date in enumerate(TRADING_DAYS[:200])
            ),
            *(
                make_bar("BRIEF", row["date"], row["close"])
                for row in histories["FIR"][110:190]
            ),
            # Duplicate keys after ticker normalization, with conflicting, equal and null closes.
            make_bar("alder", TRADING_DAYS[0], 1),
            make_bar(" BIRCH", TRADING_DAYS[40], 999),
            make_bar("Birch ", TRADING_DAYS[40], None),
            *(make_bar(raw_ticker, last_date, 5) for raw_ticker in ("flat", " flat")),
            *series("TIED", [4, 6, 9]),
            make_bar("tied", 2, 9),
            # Zero and negative base prices, a single-row ticker, and numeric boundary values.
            *series("ZERO", [0, 3, 0, 4, 5, 4, 40, 4, 5]),
            *series("NIL", [0, 1]),
            *series("MINUS", [-2, 3, -1, 2]),
            *(make_bar(ticker, last_date, 7) for ticker in ("ZERO", "NIL", "MINUS")),
            make_bar("ONCE", 5, 1, open=0, high=1, low=2, volume=-5),
            make_bar("UNPRICED", 9, None),
            make_bar("  ", 9, 1),
            *series("HUGE", ["9999999999.9999", "9999999999.9998", "9999999999.9997"]),
            *series("HUGER", ["9999999999.9998", "9999999999.9997", "0.0001"]),
            *(
                make_bar(ticker, 10, 1, volume=2**63 - 1)
                for ticker in ("HEAVY", "HEAVIER")
            ),
            make_bar("HEAVY", 11, 1, volume=2**63 - 1),
        ]
    )


def _make_deliveries(histories: dict[str, list[dict]]) -> list[dict]:
    fetches = []
    for ticker in _REGULAR_TICKERS[:4]:
        bars = histories[ticker]
        for end in (len(bars) - 12, *range(len(bars) - 6, len(bars) + 1)):
            run_ts = datetime.combine(
                bars[end - 1]["date"] + timedelta(days=1), time(2)
            )
            fetches.append(
                (run_ts, bars[end - 3 : end] if fetches and end % 12 else bars[:end])
            )
    polled_bars = [
        make_bar("alder ", TRADING_DAYS[-1], 60 + minute // 4 % 3)
        for minute in range(40)
    ]
    fetches += [
        (FETCHED_AT + timedelta(minutes=7 * n), [row])
        for n, row in enumerate(polled_bars)
    ]
    incomplete_bars = [
        make_bar(None, 1, 1),
        make_bar("FIR", None, 1),
        make_bar("NEW", 1, None),
    ]
    fetches += [
        # A late correction, a bar predating the history, and two closes with the same timestamp.
        (
            FETCHED_AT,
            [make_bar("ALDER", TRADING_DAYS[30], 77), make_bar("BIRCH", -20, 3)],
        ),
        (
            FETCHED_AT,
            [
                make_bar("NEW", TRADING_DAYS[-1], 0),
                make_bar("NEW", TRADING_DAYS[-1], -1, open=2),
            ],
        ),
        (
            FETCHED_AT,
            [
                make_bar("ZERO", 0, 0),
                make_bar("NIL", 0, 2),
                make_bar("ZERO", TRADING_DAYS[-1], 8),
            ],
        ),
        (FETCHED_AT + timedelta(days=9), incomplete_bars),
        # A time skipped by DST in New York, then gaps of exactly 80 hours and slightly longer.
        *(
            (RUN_TIMESTAMPS[0] + timedelta(hours=h), [make_bar("RARE", 400, 1)])
            for h in (0, 160, 240.01, 80)
        ),
    ]
    rows = [
        row | {"fetch_id": fetch_id, "fetched_at": fetched_at}
        for fetch_id, (fetched_at, bars) in enumerate(fetches)
        for row in bars
    ]
    rows = [row | {"delivery_id": delivery_id} for delivery_id, row in enumerate(rows)]
    return rows + rows[::9] + rows[-8:]


def _make_vendor_frames(histories: dict[str, list[dict]]) -> list[dict]:
    def make_history_frame(frame_id: int, ticker: str, scale: float) -> dict:
        bars = histories[ticker.upper()]
        metrics = {
            "Close": [float(row["close"]) * scale + 1e-7 for row in bars],
            "Volume": [row["volume"] for row in bars],
        }
        return frame(
            frame_id, ticker, FETCHED_AT, [row["date"] for row in bars], metrics
        )

    nan = float("nan")
    refetched_at = FETCHED_AT + timedelta(hours=1)
    times = [
        "2025-06-28",
        "2025-06-27 16:00:00-04:00",
        "2025-06-26",
        "2025-06-26",
        "2025-06-25",
    ]
    malformed_metrics = {
        " CLOSE ": [9.0, 1.03125, 2.0, 2.5, nan],
        "close": [8.0] * 5,
        "Adj-Close": [1.0, 1.0, 1e11, None, 1.0],
        "adjclose": [7.0] * 5,
        "High": [1.0, float("inf")],
        "Volume": [1.0, 100.7, -3.9, 1e19, nan],
        "Dividends": [0.0] * 5,
    }
    return [
        make_history_frame(1, "ALDER", 1.0),
        make_history_frame(2, "birch", 0.5),
        make_history_frame(3, "ELM-B", 1.001),
        frame(
            4,
            "BIRCH",
            refetched_at,
            ["2025-06-27", "2025-02-30"],
            {"Close": [1.0, 1.0]},
        ),
        frame(5, "00731", FETCHED_AT, ["2025-06-20"], {"Close": [3.0]}),
        frame(6, "00731", FETCHED_AT, times, malformed_metrics),
        frame(7, "NA", FETCHED_AT, ["2020-06-28", "2020-06-29"], {"Open": [1.0, 2.0]}),
        frame(8, "FIR", FETCHED_AT, [], {}),
        frame(9, "HAZEL", FETCHED_AT, [None], {"Close": [1.0]}),
        *(
            frame(
                10 + index, ticker, FETCHED_AT, ["2025-06-27"], {"Close": [1.0 + index]}
            )
            for index, ticker in enumerate(
                ["ELM_B", ' a,"b"', "../UP", "MUCHTOOLONGNAME", ""]
            )
        ),
        {
            "frame_id": 20,
            "ticker": "CEDAR",
            "fetched_at": FETCHED_AT,
            "failure": "timed out",
        },
    ]


def landing_files() -> list[dict]:
    """Return landing file rows with varying headers and deliberately malformed lines."""
    header = "date,close,high,low,open,volume,ticker\n"
    malformed_lines = [
        "2025-06-23,1.00005,x,1e11,,100.7,FIR",
        "",
        " 2025-06-24T10:00 , 2.5e1 ,NaN,inf,-.5,100.0,fir",
        '2025-06-25,"3.5","1,5",,,1e3,"A,""B",surplus',
        "2025-06-25,4,,,,9223372036854775808,NA",
        "2025-06-25,5,,,,,NA",
        header.strip(),
        ",1,,,,,FIR",
        "2025-02-30,1,,,,,FIR",
        "2025-06-26,1",
        "2025-06-26,1,,,,,ELEVENCHARS",
        "2025-06-26,,,,,,FIR",
        "2025-06-26,1.2.3,,,,,FIR",
        " ",
    ]
    spreadsheet_csv = "\ufeff Ticker ,Adj Close,DATE,Close\r\n00731,2,2025-07-01,3\r\n"
    leading_blanks_csv = '\n\n"date",close,close,ticker,note\n2025-07-01,1,2,ÄSPE,ü\n'
    return [
        make_landing_file_row(
            1, RUN_TIMESTAMPS[2], "ALDER.csv", f"{header}2025-06-27,61,62,60,,7,ALDER\n"
        ),
        make_landing_file_row(
            2,
            RUN_TIMESTAMPS[1],
            "ALDER.csv",
            f"{header}2025-06-27,51,,,5,,ALDER\n2024-01-02,9,,,,,ALDER",
        ),
        make_landing_file_row(
            3, RUN_TIMESTAMPS[2], "ALDER (1).csv", f"{header}2025-06-27,71,,,,,ALDER\n"
        ),
        make_landing_file_row(
            4, RUN_TIMESTAMPS[0], "FIR.csv", header + "\n".join(malformed_lines)
        ),
        make_landing_file_row(5, RUN_TIMESTAMPS[0], "b.csv", spreadsheet_csv),
        make_landing_file_row(6, RUN_TIMESTAMPS[1], "_ä+%.csv", leading_blanks_csv),
        make_landing_file_row(
            7, RUN_TIMESTAMPS[1], "FLAT.csv", f"{header}2024-01-02,5,5,5,,0,FLAT\n"
        ),
        make_landing_file_row(
            8, RUN_TIMESTAMPS[2], "FIR.csv.tmp", f"{header}2025-06-27,1,,,,,FIR\n"
        ),
        make_landing_file_row(9, RUN_TIMESTAMPS[2], "EMPTY.csv", ""),
        make_landing_file_row(10, RUN_TIMESTAMPS[2], "HEADER.csv", header),
        make_landing_file_row(
            11, RUN_TIMESTAMPS[2], "NOCLOSE.csv", "date,ticker\n2025-06-27,FIR\n"
        ),
    ]


def _make_watchlists() -> list[dict]:
    watchlists = [
        _REGULAR_TICKERS,
        ["ALDER", " alder", "birch", "TWICE", "UNKNOWN", None],
        ["ALDER", "FLAT", "ZERO", "MINUS"],
        ["ALDER", "ONCE"],
        ["HAZEL", "STEADY", "FROZEN", "BRIEF"],
        [None],
    ]
    return [
        {"watchlist_id": n, "ticker": t}
        for n, tickers in enumerate(watchlists)
        for t in tickers
    ]


def _make_corporate_actions() -> list[dict]:
    events = [
        ("ALDER", 100, "split", 2),
        ("alder", 100, "split", "0.1"),
        ("ALDER", 201, "dividend", "0.5"),
        ("ALDER", 202, "dividend", "0.25"),
        ("ALDER", 300, "dividend", 9999),
        ("ALDER", 900, "split", 3),
        ("BIRCH", -5, "dividend", 1),
        ("BIRCH", 50, "split", 0),
        ("BIRCH", 60, "dividend", None),
        ("BIRCH", 70, "Split", 2),
        ("ZERO", 3, "dividend", 1),
        ("ABSENT", 70, "split", 2),
    ]
    renames = [
        *((f"R{n}", n, f" r{n + 1}") for n in range(11)),
        ("BACK", 1, "FORTH"),
        ("FORTH", 2, "BACK"),
        ("SAMEDAY", 3, "R3"),
        ("FORK", 1, "R5"),
        ("FORK", 1, "R2"),
        ("SELF", 1, "self"),
        ("NOWHERE", 1, None),
    ]
    rows = [
        {
            "ticker": ticker,
            "ex_date": day(offset),
            "kind": kind,
            "amount": price(amount),
        }
        for ticker, offset, kind, amount in events
    ] + [
        {
            "ticker": ticker,
            "ex_date": day(offset),
            "kind": "rename",
            "new_ticker": new_ticker,
        }
        for ticker, offset, new_ticker in renames
    ]
    rows = [row | {"action_id": action_id} for action_id, row in enumerate(rows)]
    return rows + rows[::3]
