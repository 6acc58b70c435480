-- List each fall from a peak: how deep it went, how long it lasted and when it ended.
-- uses: stock_bars
WITH falls AS (
    SELECT ticker, min(bar_no) AS first_bar, max(bar_no) AS last_bar, count(*) AS n_bars,
           first(date ORDER BY close, date) AS trough_date, min(close) AS trough
    FROM (
        SELECT *, bar_no - row_number() OVER (PARTITION BY ticker ORDER BY date) AS run
        FROM stock_bars WHERE close < peak
    )
    GROUP BY ticker, run
)
SELECT f.ticker, top.date AS peak_date, top.close AS peak_close, trough_date,
       (trough - top.close) / nullif(top.close, 0) AS depth, back.date AS recovery_date, n_bars
FROM falls f
JOIN stock_bars top ON top.ticker = f.ticker AND top.bar_no = first_bar - 1
LEFT JOIN stock_bars back ON back.ticker = f.ticker AND back.bar_no = last_bar + 1
