-- List each day's five biggest gainers and losers.
-- uses: stock_bars
SELECT date, if(r > 0, 'gainer', 'loser') AS side,
       (row_number() OVER (PARTITION BY date, r > 0 ORDER BY abs(r) DESC, ticker))::INT AS place,
       ticker, close, round_even(r * 100 * 100, 0) / 100 AS daily_return_pct
FROM stock_bars WHERE r <> 0 QUALIFY place <= 5
