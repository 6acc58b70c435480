-- Answer each chart request with its stock's bands and averages over the dates picked.
-- uses: technicals_table
SELECT request_id, ticker, date, bb_upper, bb_lower, ma_50, ma_200
FROM chart_requests JOIN technicals_table USING (ticker)
WHERE date BETWEEN coalesce(start_date, date) AND coalesce(end_date, date)
