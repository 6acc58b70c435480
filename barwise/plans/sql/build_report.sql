-- Publish the seven report tables from the stored prices, and list their row counts.
-- uses: bars stock_bars members anomalies_table
SELECT 'prices' AS table_name, count(*) AS n_rows FROM bars
UNION ALL SELECT unnest(['returns', 'technicals', 'risk']), count(*) FROM stock_bars
UNION ALL SELECT 'summary', count(DISTINCT ticker) FROM stock_bars
UNION ALL SELECT 'correlation', count(*) FROM members
UNION ALL SELECT 'anomalies', count(*) FROM anomalies_table
