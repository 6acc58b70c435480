-- Take the market's pulse each day: risers, fallers, uptrends and large moves.
-- uses: indicator_bars
SELECT date, count(*) AS n_stocks, count(*) FILTER (r > 0) AS n_up, count(*) FILTER (r < 0)
    AS n_down,
       avg(r) AS mean_return, count(*) FILTER (close - ma_50 > 1e-9 * abs(close)) AS n_above_ma_50,
       count(*) FILTER (r > 2 * deviation) AS n_large_gains,
       count(*) FILTER (r < -2 * deviation) AS n_large_drops
FROM indicator_bars GROUP BY date
