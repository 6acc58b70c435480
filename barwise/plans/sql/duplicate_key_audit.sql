-- List the bars that the vendor sent more than once, and whether their closes agree.
-- uses: quotes
SELECT ticker, date, count(*) AS n_rows, count(DISTINCT download_id) AS n_downloads,
       count(DISTINCT close) AS n_closes, min(close) AS min_close, max(close) AS max_close,
       CASE WHEN min(close) = max(close) THEN 'repeat' ELSE 'conflict' END AS verdict
FROM quotes WHERE is_usable GROUP BY ticker, date HAVING count(*) > 1
