-- Gather each stock's score, trend, risk and large moves from one edition of the report.
-- uses: returns_table technicals_table risk_table summary_table anomalies_table
SELECT ticker, date AS last_date, count(*) OVER own AS n_bars, current_price, sharpe_ratio,
       signal_scorecard, avg(alpha) OVER own AS mean_alpha, ma_50, ma_200, rolling_volatility_30d,
       count(anomaly_type) OVER own AS n_anomalies,
       max(date) FILTER (anomaly_type IS NOT NULL) OVER own AS last_anomaly
FROM returns_table
JOIN technicals_table USING (ticker, date)
JOIN risk_table USING (ticker, date)
JOIN summary_table USING (ticker)
LEFT JOIN anomalies_table USING (ticker, date)
WINDOW own AS (PARTITION BY ticker)
QUALIFY date = max(date) OVER own
