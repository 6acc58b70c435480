-- Keep hourly counts of the feed's records, unusable records and old bars current.
-- uses: usable_records
SELECT date_trunc('hour', fetched_at) AS window_start, count(*) AS n_records,
       count(*) FILTER (record_id NOT IN (SELECT record_id FROM usable_records)) AS n_unusable,
       count(*) FILTER (bar_time < fetched_at - INTERVAL 120 HOUR) AS n_old,
       max(bar_time) AS newest_bar_time
FROM (SELECT DISTINCT * FROM vendor_bars) GROUP BY window_start
