-- List the splits and dividends for which the vendor has restated a ticker's past.
-- uses: factor_steps
SELECT ticker, date AS ex_date, previous_date,
       CASE WHEN step > 1.2 OR step < 1 / 1.2 THEN 'split' WHEN step > 1 THEN 'dividend'
            ELSE 'other' END AS action_type,
       1 / step AS ratio
FROM factor_steps
