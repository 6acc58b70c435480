-- Compare the store with the feed before a merge, and find tickers to fetch again in full.
-- uses: prices_table ingest_unadjusted_bars
WITH compared AS (
    SELECT ticker, date, abs(fresh.close - stored.close) > 1e-3 * abs(stored.close) AS differs
    FROM prices_table stored LEFT JOIN ingest_unadjusted_bars fresh USING (ticker, date)
    WHERE date BETWEEN '2023-07-04' AND '2025-07-02'
)
SELECT ticker, count(*) AS n_stored, count(differs) AS n_shared,
       count(*) FILTER (differs) AS n_restated, min(date) FILTER (differs) AS first_restated,
       first(differs ORDER BY date) IS NULL
           AND first(differs ORDER BY date) FILTER (differs IS NOT NULL) AS needs_refetch
FROM compared GROUP BY ticker HAVING count(differs) > 0
