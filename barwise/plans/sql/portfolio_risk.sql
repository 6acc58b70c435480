-- Give the return and risk of each watchlist held as an equally weighted portfolio.
-- uses: portfolio_days
SELECT watchlist_id, count(*) AS n_days, avg(p) * 252 AS annualised_return,
       stddev_samp(p) * sqrt(252) AS annualised_volatility,
       (annualised_return - 0.06) / nullif(annualised_volatility, 0) AS sharpe_ratio,
       min(value / peak - 1) AS max_drawdown
FROM (
    SELECT *, greatest(1, max(value) OVER (PARTITION BY watchlist_id ORDER BY date)) AS peak
    FROM portfolio_days
)
GROUP BY watchlist_id
