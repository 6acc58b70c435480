-- Put each watchlist's members on one calendar, so that their returns cover the same days.
-- uses: member_grid
WITH carried AS (
    SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY watchlist_id, ticker ORDER BY date)
                  AS latest
    FROM member_grid
), moved AS (
    SELECT *, latest / nullif(lag(latest) OVER w, 0) - 1 AS aligned_return
    FROM carried WINDOW w AS (PARTITION BY watchlist_id, ticker ORDER BY date)
)
SELECT watchlist_id, ticker, date, latest AS close,
       moved.close IS NULL AND latest IS NOT NULL AS is_filled, aligned_return,
       count(aligned_return) OVER (PARTITION BY watchlist_id, date) = n_members AS is_complete
FROM moved
