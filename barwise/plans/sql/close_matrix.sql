-- Lay out each watchlist's closes with one row per date and one entry per member.
-- uses: member_grid
SELECT watchlist_id, date, list(close ORDER BY ticker) AS closes, count(close) AS n_present,
       count(close) = count(*) AS is_complete
FROM member_grid GROUP BY watchlist_id, date
