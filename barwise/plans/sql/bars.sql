-- Each stored bar once, numbered within its ticker, with its return r.
SELECT *, NOT starts_with(ticker, '^') AS is_stock,
       row_number() OVER w AS bar_no,
       close / nullif(lag(close) OVER w, 0) - 1 AS r
FROM (SELECT DISTINCT * FROM price_bars)
WINDOW w AS (PARTITION BY ticker ORDER BY date)
