-- Count each ticker's dates in the store, in the vendor's frames and in the feed.
-- uses: quotes usable_records
SELECT ticker,
       count(DISTINCT date) FILTER (source = 'store') AS n_store,
       count(DISTINCT date) FILTER (source = 'frames') AS n_frames,
       count(DISTINCT date) FILTER (source = 'feed') AS n_feed,
       count(DISTINCT date) AS n_dates, min(date) AS first_date, max(date) AS last_date
FROM (
    SELECT ticker, date, 'store' AS source FROM price_bars
    UNION ALL SELECT ticker, date, 'frames' FROM quotes WHERE is_usable
    UNION ALL SELECT ticker, date, 'feed' FROM usable_records
)
GROUP BY ticker
