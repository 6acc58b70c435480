-- Merge new, late and restated feed bars into the price store, and expire the oldest bars.
-- uses: prices_table ingest_unadjusted_bars
SELECT *, 'inserted' AS origin
FROM ingest_unadjusted_bars ANTI JOIN prices_table USING (ticker, date)
UNION ALL
SELECT *, 'replaced' FROM ingest_unadjusted_bars SEMI JOIN prices_table USING (ticker, date)
UNION ALL
SELECT *, 'kept' FROM prices_table ANTI JOIN ingest_unadjusted_bars USING (ticker, date)
WHERE date BETWEEN '2023-07-04' AND '2025-07-02'
