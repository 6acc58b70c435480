-- Keep each watchlist's cards showing its members' latest price and change.
-- uses: feed_returns
SELECT DISTINCT watchlist_id, ticker, date, round_even(close * 100, 0) / 100 AS current_price,
       round_even(r * 100 * 100, 0) / 100 AS change_pct
FROM watchlist_members JOIN feed_returns USING (ticker)
QUALIFY date = max(date) OVER (PARTITION BY ticker)
