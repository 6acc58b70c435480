-- List where a stock lacks trading days, so that one "daily" return covers several.
-- uses: bars
SELECT a.ticker, a.date AS last_bar_date, b.date AS next_bar_date, count(*) AS n_missing,
       b.r AS gap_return
FROM bars a
JOIN bars b ON b.ticker = a.ticker AND b.bar_no = a.bar_no + 1
JOIN bars day ON day.ticker = '^IDX' AND day.date > a.date AND day.date < b.date
WHERE a.is_stock
GROUP BY a.ticker, a.date, b.date, b.r
