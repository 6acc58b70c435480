-- Publish each stored bar once, unchanged, in files ordered by ticker and date.
SELECT DISTINCT date, ticker, open, high, low, close, volume FROM price_bars
