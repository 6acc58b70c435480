-- Each usable feed record once, with its ticker and exchange date.
SELECT DISTINCT *, symbol AS ticker, (bar_time + INTERVAL 330 MINUTE)::DATE AS date
FROM vendor_bars WHERE symbol <> '' AND bar_time IS NOT NULL AND isfinite(adj_close)
