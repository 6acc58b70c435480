-- Rank all stocks by their Sharpe ratio.
-- uses: stock_figures
SELECT ticker, sharpe_ratio, rank() OVER (ORDER BY sharpe_ratio DESC NULLS LAST) AS sharpe_rank
FROM stock_figures
