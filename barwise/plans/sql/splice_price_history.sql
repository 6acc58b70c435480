-- Repair the store, then close the false jumps of the actions that the feed cannot date.
-- uses: repair_price_history usable_records prices_table
WITH fetches AS (
    SELECT ticker, date, max(fetched_at) AS fetched_at FROM usable_records GROUP BY ticker, date
), compared AS (
    SELECT b.*, fetched_at, if(b.close > 0 AND p.close > 0, b.close / p.close, NULL) AS level
    FROM repair_price_history b
    LEFT JOIN prices_table p USING (ticker, date) LEFT JOIN fetches USING (ticker, date)
), levels AS (
    SELECT ticker, fetched_at AS resent_at, median(level) AS resent_level,
           quantile_cont(level, 0.75) / quantile_cont(level, 0.25) - 1 AS spread
    FROM compared WHERE fetched_at IS NOT NULL
    GROUP BY ticker, fetched_at HAVING count(level) >= 10
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY ticker)
), judged AS (
    SELECT *, (fetched_at < resent_at) IS NOT FALSE AND abs(level / factor - 1) <= 1e-3
                  AND abs(resent_level / factor - 1) > 1e-3 + 2 * spread AS is_spliced,
           if(is_spliced, resent_level / factor, 1) AS splice
    FROM compared LEFT JOIN levels USING (ticker)
)
SELECT date, ticker, open * splice AS open, high * splice AS high, low * splice AS low,
       close * splice AS close, volume, n_actions + if(is_spliced, 1, 0) AS n_actions,
       factor * splice AS factor
FROM judged
