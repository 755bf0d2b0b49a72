WITH {clean_bars}
SELECT ticker, min(open) AS open_min, max(open) AS open_max, min(high) AS high_min,
       max(high) AS high_max, min(low) AS low_min, max(low) AS low_max,
       min(close) AS close_min, max(close) AS close_max,
       CAST(min(volume) AS DOUBLE) AS volume_min, CAST(max(volume) AS DOUBLE) AS volume_max
FROM clean_bars GROUP BY ticker
