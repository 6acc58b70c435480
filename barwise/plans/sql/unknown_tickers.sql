-- List the mistyped or unknown tickers that every other job silently leaves out.
WITH known AS (SELECT DISTINCT ticker FROM price_bars)
SELECT ticker,
       (SELECT count(DISTINCT watchlist_id) FROM watchlist_members m WHERE m.ticker = typed.ticker)
           AS n_watchlists,
       (SELECT count(*) FROM chart_requests q WHERE q.ticker = typed.ticker) AS n_requests,
       (SELECT CASE WHEN count(*) = 1 THEN min(known.ticker) END FROM known
        WHERE upper(trim(known.ticker)) = upper(trim(typed.ticker))) AS suggestion
FROM (
    SELECT ticker FROM watchlist_members UNION SELECT ticker FROM chart_requests
    EXCEPT SELECT ticker FROM known
) typed
WHERE ticker IS NOT NULL
