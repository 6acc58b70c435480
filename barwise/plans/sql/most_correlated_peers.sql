-- Find, exactly, the five stocks in the whole market that move most like each stock.
-- uses: stock_bars
WITH pairs AS (
    SELECT a.ticker, b.ticker AS peer, round_even(corr(a.r, b.r) * 1000, 0) / 1000 AS correlation,
           count(*) AS n_dates
    FROM stock_bars a JOIN stock_bars b USING (date)
    WHERE a.ticker <> b.ticker AND a.r IS NOT NULL AND b.r IS NOT NULL
    GROUP BY a.ticker, b.ticker
    HAVING count(*) >= 60 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
)
SELECT ticker, (row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, peer))::INT
    AS place,
       peer, correlation, n_dates
FROM pairs QUALIFY place <= 5
