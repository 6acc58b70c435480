-- Record every adjusted close that each bar has had, so that past reports can be explained.
-- uses: usable_records
WITH marked AS (
    SELECT *, adj_close IS DISTINCT FROM lag(adj_close) OVER w AS is_change
    FROM usable_records WINDOW w AS (PARTITION BY ticker, date ORDER BY fetched_at, record_id)
), numbered AS (
    SELECT *, (sum(is_change::INT) OVER w)::INT AS version_no
    FROM marked WINDOW w AS (PARTITION BY ticker, date ORDER BY fetched_at, record_id)
)
SELECT ticker, date, version_no, min(adj_close) AS adj_close, count(*) AS n_records,
       min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY ticker, date ORDER BY version_no) AS valid_to
FROM numbered GROUP BY ticker, date, version_no
