-- Copy the report to CSV for spreadsheets and BI tools, and list the rows of each table.
-- uses: build_report members
SELECT * FROM build_report WHERE table_name <> 'correlation'
UNION ALL SELECT 'correlation', coalesce(sum(n_members), 0)::BIGINT FROM members
