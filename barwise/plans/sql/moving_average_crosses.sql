-- List the golden and death crosses of the 50-bar and 200-bar means.
-- uses: indicator_bars
SELECT date, ticker, if(ma_50 - ma_200 > 1e-9 * abs(ma_200), 'golden', 'death') AS cross_type,
       ma_50, ma_200
FROM indicator_bars WHERE bar_no >= 200
QUALIFY cross_type <> lag(cross_type) OVER (PARTITION BY ticker ORDER BY date)
