-- Show which watchlists have no cached prices, or only some that are over 20 hours old.
SELECT watchlist_id, count(f.file_id) AS n_files,
       first(f.file_id ORDER BY modified_at DESC, f.file_id DESC) AS file_id,
       date_diff('microsecond', max(modified_at), TIMESTAMP '2025-07-03 12:00:00') / 3.6e9
           AS age_hours,
       coalesce(max(modified_at) < TIMESTAMP '2025-07-02 16:00:00', true) AS is_stale
FROM watchlists LEFT JOIN csv_files f USING (watchlist_id)
GROUP BY watchlist_id
