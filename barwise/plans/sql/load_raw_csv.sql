-- Type the lines of the cached CSV files, and set malformed ones aside.
SELECT file_id, line_no, try_cast(f[1] AS DATE) AS date, f[2] AS ticker,
       try_cast(f[3] AS DOUBLE) AS open, try_cast(f[4] AS DOUBLE) AS high,
       try_cast(f[5] AS DOUBLE) AS low, try_cast(f[6] AS DOUBLE) AS close,
       CASE WHEN f[7] ILIKE '%e%' THEN try_cast(trunc(try_cast(f[7] AS DOUBLE)) AS BIGINT)
            ELSE try_cast(split_part(f[7], '.', 1) AS BIGINT) END AS volume
FROM (SELECT *, string_split(line_text, ',') AS f FROM csv_lines)
WHERE len(f) = 7 AND f[2] <> '' AND f[6] <> ''
  AND regexp_full_match(f[1], '\d{4}-\d\d-\d\d') AND try_cast(f[1] AS DATE) >= '0001-01-01'
  AND list_bool_and(list_transform(f[3:7], lambda x: x = '' OR coalesce(
      regexp_full_match(x, '-?\d+(\.\d+)?([eE][-+]?\d+)?') AND isfinite(try_cast(x
          AS DOUBLE)), false
  )))
