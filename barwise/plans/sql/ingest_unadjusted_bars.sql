-- Adjust the feed for splits and dividends, and keep the newest version of each bar.
-- uses: stream_store_upsert
SELECT * EXCLUDE (record_id) FROM stream_store_upsert
WHERE date BETWEEN '2023-07-04' AND '2025-07-02'
