-- Every member on every date of its watchlist, with a null close where it has no bar.
-- uses: bars members
SELECT watchlist_id, ticker, date, close, n_members
FROM members
JOIN (SELECT DISTINCT watchlist_id, date FROM members JOIN bars USING (ticker)) USING (watchlist_id)
LEFT JOIN bars USING (ticker, date)
