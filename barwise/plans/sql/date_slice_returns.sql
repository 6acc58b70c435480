-- Sum up each requested stock's return and alpha over the dates picked in the slicer.
-- uses: stock_bars
SELECT request_id, count(date) AS n_bars, min(date) AS first_date, max(date) AS last_date,
       product(1 + r) - 1 AS period_return, avg(r - benchmark_return) AS mean_alpha
FROM chart_requests q LEFT JOIN stock_bars b
  ON b.ticker = q.ticker AND date BETWEEN coalesce(start_date, date) AND coalesce(end_date, date)
GROUP BY request_id
