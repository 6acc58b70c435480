-- The newest version of each feed bar, with its return r on the ticker's previous date.
-- uses: stream_store_upsert
SELECT *, close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS r
FROM stream_store_upsert
