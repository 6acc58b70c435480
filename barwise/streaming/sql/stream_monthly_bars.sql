-- Keep every series' monthly bars current, the unfinished month included.
-- uses: prices_table
SELECT ticker, date_trunc('month', date)::DATE AS month_start, count(*) AS n_bars,
       first(open ORDER BY date) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY date) AS close, try_cast(sum(volume) AS BIGINT) AS volume
FROM prices_table GROUP BY ticker, month_start
