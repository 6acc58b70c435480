-- Merge the feed, then adjust the stored bars for the splits and dividends that they missed.
-- uses: upsert_price_store usable_records corporate_actions
WITH fetches AS (
    SELECT ticker, date, (max(fetched_at) + INTERVAL 330 MINUTE)::DATE AS fetched_on
    FROM usable_records GROUP BY ticker, date
), lacking AS (
    SELECT b.ticker, b.date, count(s.ratio) AS n_actions, coalesce(product(s.ratio), 1) AS factor
    FROM upsert_price_store b
    LEFT JOIN fetches f ON (f.ticker, f.date) = (b.ticker, b.date)
    LEFT JOIN corporate_actions s ON s.ticker = b.ticker AND b.date < s.ex_date
        AND if(origin = 'kept', s.ex_date > '2025-06-20', fetched_on <= s.previous_date)
    GROUP BY b.ticker, b.date
)
SELECT date, ticker, open * factor AS open, high * factor AS high, low * factor AS low,
       close * factor AS close, volume, n_actions, factor
FROM upsert_price_store JOIN lacking USING (ticker, date)
