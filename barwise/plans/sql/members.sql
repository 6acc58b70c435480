-- Each watchlist's distinct tickers that have bars, at their lowest position.
SELECT watchlist_id, ticker, min(position) AS position,
       count(*) OVER (PARTITION BY watchlist_id) AS n_members
FROM watchlist_members WHERE ticker IN (SELECT ticker FROM price_bars)
GROUP BY watchlist_id, ticker
