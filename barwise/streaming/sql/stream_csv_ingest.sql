-- Type CSV lines as they land, set malformed ones aside, and account for each file's lines.
-- uses: load_raw_csv
SELECT file_id, count(date) AS n_good,
       count(*) FILTER (date IS NULL AND NOT is_skipped) AS n_quarantined,
       count(*) FILTER (is_skipped) AS n_skipped, min(date) AS first_date, max(date) AS last_date
FROM (
    SELECT *, coalesce(line_text, '') IN ('', 'date,ticker,open,high,low,close,volume')
        AS is_skipped
    FROM csv_lines
) LEFT JOIN load_raw_csv USING (file_id, line_no)
GROUP BY file_id
