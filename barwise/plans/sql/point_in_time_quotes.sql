-- Recover the price that each request could have been shown, and whether it was revised.
-- uses: usable_records
WITH delivered AS (
    SELECT *, first(adj_close) OVER (
        PARTITION BY ticker, date ORDER BY fetched_at DESC, record_id DESC
    ) AS price_now
    FROM usable_records WHERE bar_time <= fetched_at
)
SELECT request_id, date AS quote_date, record_id, adj_close AS price_then, price_now,
       adj_close <> price_now AS was_revised
FROM chart_requests q LEFT JOIN delivered d ON d.ticker = q.ticker AND fetched_at <= requested_at
QUALIFY row_number() OVER (
    PARTITION BY request_id ORDER BY date DESC, fetched_at DESC, record_id DESC
) = 1
