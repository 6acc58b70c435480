-- Give every series' closes with the large moves labelled, for charting.
-- uses: bars anomalies_table
SELECT date, ticker, bars.close, daily_return_pct, anomaly_type
FROM bars LEFT JOIN anomalies_table USING (ticker, date)
