-- Place each stock by volatility and one-year return, and mark the efficient frontier.
-- uses: stock_figures
SELECT ticker, annualised_volatility_pct, annualised_return_pct, return_1y_pct,
       CASE WHEN annualised_volatility_pct IS NOT NULL AND return_1y_pct IS NOT NULL
           THEN NOT EXISTS (
           SELECT 1 FROM stock_figures rival
           WHERE rival.annualised_volatility_pct <= own.annualised_volatility_pct
             AND rival.return_1y_pct >= own.return_1y_pct
             AND (rival.annualised_volatility_pct < own.annualised_volatility_pct
                  OR rival.return_1y_pct > own.return_1y_pct)
       ) END AS on_frontier
FROM stock_figures own
