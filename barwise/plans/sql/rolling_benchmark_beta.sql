-- Track each stock's beta and correlation to the benchmark over a moving 60 days.
-- uses: stock_bars
SELECT date, ticker,
       CASE WHEN min(b) OVER w < max(b) OVER w THEN regr_slope(r, b) OVER w END AS beta,
       CASE WHEN min(b) OVER w < max(b) OVER w AND min(r) OVER w < max(r) OVER w
            THEN corr(r, b) OVER w END AS correlation
FROM (SELECT *, benchmark_return AS b FROM stock_bars) WHERE r IS NOT NULL AND b IS NOT NULL
WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS 59 PRECEDING)
QUALIFY count(*) OVER w = 60
