-- The manifest of a first refresh, which has to build every table.
-- uses: build_report
SELECT table_name, true AS rebuilt, n_rows FROM build_report
