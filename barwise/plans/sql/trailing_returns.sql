-- Give each series' return over the last month, quarter, half year, year and its whole life.
-- uses: bars
SELECT ticker, len(c) AS n_bars, last_date, c[-1] AS last_close,
       round_even((c[-1] / nullif(c[-21], 0) - 1) * 100 * 100, 0) / 100 AS return_1m_pct,
       round_even((c[-1] / nullif(c[-63], 0) - 1) * 100 * 100, 0) / 100 AS return_3m_pct,
       round_even((c[-1] / nullif(c[-126], 0) - 1) * 100 * 100, 0) / 100 AS return_6m_pct,
       round_even((c[-1] / nullif(c[-252], 0) - 1) * 100 * 100, 0) / 100 AS return_1y_pct,
       round_even((c[-1] / nullif(c[1], 0) - 1) * 100 * 100, 0) / 100 AS return_all_pct
FROM (SELECT ticker, max(date) AS last_date, list(close ORDER BY date) AS c
    FROM bars GROUP BY ticker)
