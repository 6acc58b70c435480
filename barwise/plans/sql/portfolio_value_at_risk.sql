-- Estimate each day what a watchlist could lose, from its past, and count when it lost more.
-- uses: portfolio_days
WITH assessed AS (
    SELECT watchlist_id, date, p, list_sort(list(p) OVER past)[:13] AS worst
    FROM portfolio_days
    WINDOW past AS (
        PARTITION BY watchlist_id ORDER BY date ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER past = 250
)
SELECT watchlist_id, date, p AS portfolio_return, -worst[13] AS value_at_risk,
       -list_avg(worst) AS expected_shortfall, worst[13] - p > 1e-9 AS is_breach,
       avg(is_breach::INT) OVER (PARTITION BY watchlist_id ORDER BY date) AS breach_rate
FROM assessed
