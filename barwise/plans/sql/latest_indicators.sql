-- Screen stocks by their last bar's indicators and how near they are to a BUY or SELL.
-- uses: indicator_bars
SELECT ticker, date, close, rsi_14, macd, macd_signal, ma_50,
       if(rsi_14 < 40, 1, 0) + if(macd > macd_signal, 1, 0) + if(close > ma_50, 1, 0)
           AS buy_conditions,
       if(rsi_14 > 65, 1, 0) + if(macd < macd_signal, 1, 0) + if(close < ma_50, 1, 0)
           AS sell_conditions
FROM indicator_bars WHERE is_last
