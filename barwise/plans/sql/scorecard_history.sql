-- Replay the scorecard over each stock's past, as spells of BUY, HOLD and SELL.
-- uses: indicator_bars
SELECT ticker, min(date) AS start_date, max(date) AS end_date, signal_scorecard, count(*) AS n_bars
FROM (
    SELECT *, bar_no - row_number() OVER (PARTITION BY ticker, signal_scorecard ORDER BY date)
        AS run
    FROM indicator_bars
)
GROUP BY ticker, signal_scorecard, run
