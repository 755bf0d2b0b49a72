SELECT ticker, CAST(bar_time AS DATE) AS date, open, high, low, close, volume, fetched_at
FROM price_bars
