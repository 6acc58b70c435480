-- Show whether prices went on or turned back 1, 5 and 20 bars after a large move.
-- uses: bars anomalies_table
SELECT anomaly_type, horizon, count(*) AS n_events, avg(outcome) AS mean_forward_return,
       median(outcome) AS median_forward_return, avg((outcome > 0)::INT) AS share_positive
FROM (
    SELECT anomaly_type, (later.bar_no - event.bar_no)::INT AS horizon,
           later.close / event.close - 1 AS outcome
    FROM anomalies_table JOIN bars event USING (ticker, date) JOIN bars later USING (ticker)
    WHERE later.bar_no - event.bar_no IN (1, 5, 20) AND event.close <> 0
)
GROUP BY anomaly_type, horizon
