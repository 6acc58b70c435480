"""Input table schemas.

Timestamps are timezone-naive UTC, except ``vendor_frames.bar_time``, which is exchange local time.
"""

BAR_KEY = ["ticker", "date"]
BAR_COLUMNS = ("date", "ticker", "open", "high", "low", "close", "volume")
BAR_SCHEMA = "date DATE, ticker STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT"
PRICE_FIELDS = ("open", "high", "low", "close")

SCHEMAS = {
    # The adjusted price store. Rows with the same ticker and date are exact duplicates.
    "price_bars": BAR_SCHEMA,
    # One row per request to the vendor.
    "downloads": """
        download_id BIGINT, watchlist_id BIGINT, fetched_at TIMESTAMP_NTZ, start_date DATE,
        end_date DATE, tickers ARRAY<STRING>, error_text STRING""",
    # Adjusted vendor responses: one row per download and bar time, with quotes for all its tickers.
    "vendor_frames": """
        frame_id BIGINT, download_id BIGINT, fetched_at TIMESTAMP_NTZ, bar_time TIMESTAMP_NTZ,
        quotes ARRAY<STRUCT<
            symbol: STRING, open: DOUBLE, high: DOUBLE, low: DOUBLE, close: DOUBLE, volume: DOUBLE
        >>""",
    # The vendor's unadjusted feed. Rows with the same record_id are exact duplicates.
    "vendor_bars": """
        record_id BIGINT, fetched_at TIMESTAMP_NTZ, symbol STRING, bar_time TIMESTAMP_NTZ,
        open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, adj_close DOUBLE, volume DOUBLE""",
    # The watchlists' cached CSV files and their contents.
    "csv_files": "file_id BIGINT, watchlist_id BIGINT, file_path STRING, modified_at TIMESTAMP_NTZ",
    "csv_lines": "file_id BIGINT, line_no BIGINT, line_text STRING",
    # The lists of tickers that users follow.
    "watchlists": "watchlist_id BIGINT, title STRING, benchmark_ticker STRING",
    "watchlist_members": "watchlist_id BIGINT, ticker STRING, position INT",
    # The tickers and date ranges requested by dashboard users.
    "chart_requests": """
        request_id BIGINT, requested_at TIMESTAMP_NTZ, ticker STRING, start_date DATE,
        end_date DATE""",
}
