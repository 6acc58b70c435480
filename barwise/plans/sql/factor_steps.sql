-- The confirmed steps in each ticker's adjustment factor.
-- uses: usable_records
WITH fetched AS (
    SELECT * FROM usable_records WHERE bar_time <= fetched_at
    QUALIFY record_id = max(record_id) OVER (PARTITION BY ticker, fetched_at, date)
), with_newest AS (
    SELECT * FROM fetched
    UNION ALL
    SELECT * REPLACE (NULL AS fetched_at) FROM (
        FROM fetched QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY ticker, date)
    )
), compared AS (
    SELECT *, (adj_close / close) / lag(adj_close / close) OVER w AS step,
           1e-4 + 0.02 / least(adj_close, lag(adj_close) OVER w) AS noise,
           abs(step - 1) > noise AS is_step, lag(date) OVER w AS previous_date
    FROM with_newest WHERE isfinite(close) AND close > 0 AND adj_close > 0
    WINDOW w AS (PARTITION BY ticker, fetched_at ORDER BY date)
), lone_steps AS (
    SELECT *, lag(is_step) OVER w AS step_before, lead(is_step) OVER w AS step_after
    FROM compared WINDOW w AS (PARTITION BY ticker, fetched_at ORDER BY date)
    QUALIFY is_step AND step_before IS NOT TRUE AND step_after IS NOT TRUE
), steps AS (
    SELECT * FROM lone_steps s
    WHERE (fetched_at IS NOT NULL OR (NOT step_before AND NOT step_after))
    AND date - previous_date <= 30 AND NOT EXISTS (
        FROM fetched r
        WHERE r.ticker = s.ticker AND r.date > s.previous_date AND r.date < s.date
    )
)
SELECT ticker, date, previous_date, step
FROM steps s
WHERE (NOT step_before AND NOT step_after) OR EXISTS (
    FROM steps o
    WHERE (o.ticker, o.date) = (s.ticker, s.date) AND o.fetched_at IS DISTINCT FROM s.fetched_at
        AND abs(o.step / s.step - 1) <= s.noise
)
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY ticker, date)
