-- Every element of the vendor's frames, with numbers that are not finite as null.
SELECT frame_id, download_id, fetched_at, quote_no, bar_time::DATE AS date, q.symbol AS ticker,
       CASE WHEN isfinite(q.open) THEN q.open END AS open,
       CASE WHEN isfinite(q.high) THEN q.high END AS high,
       CASE WHEN isfinite(q.low) THEN q.low END AS low,
       CASE WHEN isfinite(q.close) THEN q.close END AS close,
       try_cast(trunc(q.volume) AS BIGINT) AS volume,
       q.symbol <> '' AND isfinite(q.close) AS is_usable
FROM (SELECT *, unnest(quotes) AS q, generate_subscripts(quotes, 1) AS quote_no FROM vendor_frames)
