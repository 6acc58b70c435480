-- Prepare the overview page: each watchlist's cards, and all prices rebased to 100.
-- uses: members summary_table rebased_prices
SELECT watchlist_id, (row_number() OVER (PARTITION BY watchlist_id ORDER BY position))::INT
    AS card_no,
       ticker, current_price, return_1y_pct, signal_scorecard, last_rebased
FROM members JOIN summary_table USING (ticker)
JOIN (SELECT ticker, last(rebased ORDER BY date) AS last_rebased
    FROM rebased_prices GROUP BY ticker)
    USING (ticker)
