-- List the stretches of frozen closes, which flatter volatility and distort indicators.
-- uses: stock_bars
SELECT ticker, min(date) AS start_date, max(date) AS end_date, count(*) AS n_bars, close,
       count(*) FILTER (volume > 0) AS n_traded, max(bar_no) = max(length) AS is_open
FROM (
    SELECT *, bar_no - row_number() OVER (PARTITION BY ticker, close ORDER BY date) AS run,
           count(*) OVER (PARTITION BY ticker) AS length
    FROM stock_bars
)
GROUP BY ticker, close, run HAVING count(*) >= 5
