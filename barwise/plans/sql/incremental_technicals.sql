-- Publish the technicals of the bars before a day, then extend them with the later bars.
-- uses: technicals_table
SELECT *, if(date < '2025-06-01', 1, 2) AS batch_no FROM technicals_table
