-- Print each watchlist's summary as a block of fixed-width text, one line per stock.
-- uses: members summary_table
SELECT watchlist_id, count(*) AS n_stocks, string_agg(concat_ws(' | ',
    rpad(shown, greatest(12, length(shown))::INT, ' '),
    printf('Price: ₹%8.1f', round_even(current_price * 10, 0) / 10 + 0.0),
    printf('1Y Return: %6.1f%%', coalesce(round_even(return_1y_pct * 10, 0) / 10 + 0.0, 'nan')),
    printf('RSI: %5.1f', coalesce(current_rsi, 'nan')),
    printf('MACD: %-8s', macd_signal),
    printf('Sharpe: %5.2f', coalesce(sharpe_ratio + 0.0, 'nan')),
    printf('Volatility: %5.1f%%',
        coalesce(round_even(annualised_volatility_pct * 10, 0) / 10, 'nan')),
    printf('Signal: %s', signal_scorecard)
), chr(10) ORDER BY position) AS digest
FROM members
JOIN (SELECT *, replace(replace(ticker, '.NS', ''), '^', '') AS shown FROM summary_table)
    USING (ticker)
GROUP BY watchlist_id
