-- Replace the raw CSV store with the two years of bars in the vendor's frames.
-- uses: quotes
SELECT date, ticker, open, high, low, close, volume
FROM quotes WHERE is_usable AND date BETWEEN '2023-07-04' AND '2025-07-02'
QUALIFY row_number() OVER (
    PARTITION BY ticker, date ORDER BY fetched_at DESC, frame_id DESC, quote_no DESC
) = 1
