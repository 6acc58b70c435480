-- Check every feed record, and list the faulty ones with their reasons.
SELECT DISTINCT record_id, symbol, concat_ws(',',
    CASE WHEN coalesce(symbol, '') = '' THEN 'no_symbol' END,
    CASE WHEN bar_time IS NULL THEN 'no_time' END,
    CASE WHEN bar_time > fetched_at THEN 'future_time' END,
    CASE WHEN adj_close IS NULL OR NOT isfinite(adj_close) THEN 'no_close' END,
    CASE WHEN len(list_filter([open, high, low, close, adj_close],
        lambda x: isinf(x) OR x <= 0)) > 0
         THEN 'bad_price' END,
    CASE WHEN isfinite(high) AND isfinite(low) AND high < low THEN 'high_below_low' END,
    CASE WHEN volume < 0 OR isinf(volume) THEN 'bad_volume' END
) AS reasons
FROM vendor_bars WHERE reasons <> ''
