-- Keep an adjusted price store current. The newest fetch of a bar wins, whenever it arrives.
-- uses: usable_records
SELECT date, ticker,
       CASE WHEN isfinite(open) THEN open * factor END AS open,
       CASE WHEN isfinite(high) THEN high * factor END AS high,
       CASE WHEN isfinite(low) THEN low * factor END AS low,
       adj_close AS close, try_cast(trunc(volume) AS BIGINT) AS volume, record_id
FROM (
    SELECT *, CASE WHEN isfinite(close) AND close <> 0 THEN adj_close / close END AS factor
    FROM usable_records
)
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, record_id DESC) = 1
