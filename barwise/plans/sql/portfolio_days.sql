-- Each watchlist's equally weighted return p by date, and the value of 1 invested.
-- uses: bars members
SELECT watchlist_id, date, count(*) AS n_members, avg(r) AS p,
       product(1 + avg(r)) OVER (PARTITION BY watchlist_id ORDER BY date) AS value
FROM members JOIN bars USING (ticker) WHERE r IS NOT NULL
GROUP BY watchlist_id, date
