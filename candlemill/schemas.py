"""Column names and types shared by all jobs."""

PRICE = "decimal(14,4)"
MAX_TICKER_LENGTH = 10

BAR_KEY = ("ticker", "date")
PRICE_COLUMNS = ("open", "high", "low", "close", "adjusted_close")
VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
BAR_COLUMNS = ("date", "ticker", *VALUE_COLUMNS)

# Vendor column names for the adjusted close, in order of preference.
ADJUSTED_CLOSE_NAMES = ("adjusted_close", "adj_close", "adjclose")

BAR_SCHEMA = ", ".join(
    [
        "date date",
        "ticker string",
        *(f"{name} {PRICE}" for name in PRICE_COLUMNS),
        "volume bigint",
    ]
)

INPUT_SCHEMAS = {
    "raw_prices": f"id bigint, {BAR_SCHEMA}, ingested_at timestamp_ntz",
    "bar_deliveries": (
        f"delivery_id bigint, fetch_id bigint, {BAR_SCHEMA}, fetched_at timestamp_ntz"
    ),
    "vendor_frames": (
        "frame_id bigint, ticker string, fetched_at timestamp_ntz, failure string, "
        "index_name string, bar_times array<string>, "
        "series array<struct<metric: string, symbol: string, cells: array<double>>>"
    ),
    "landing_files": "file_id bigint, batch_ts timestamp_ntz, file_name string, content string",
    "tracked_tickers": "ticker string, sector string",
    "watchlists": "watchlist_id bigint, ticker string",
    "corporate_actions": (
        "action_id bigint, ticker string, ex_date date, kind string, "
        f"amount {PRICE}, new_ticker string"
    ),
    "market_calendar": "date date, is_open boolean",
}
