scaled_bars AS (
  SELECT ticker, date,
    (open - min(open) OVER t) / CASE WHEN max(open) OVER t - min(open) OVER t = 0 THEN 1
                                     ELSE max(open) OVER t - min(open) OVER t END AS open_s,
    (high - min(high) OVER t) / CASE WHEN max(high) OVER t - min(high) OVER t = 0 THEN 1
                                     ELSE max(high) OVER t - min(high) OVER t END AS high_s,
    (low - min(low) OVER t) / CASE WHEN max(low) OVER t - min(low) OVER t = 0 THEN 1
                                   ELSE max(low) OVER t - min(low) OVER t END AS low_s,
    (close - min(close) OVER t) / CASE WHEN max(close) OVER t - min(close) OVER t = 0 THEN 1
                                       ELSE max(close) OVER t - min(close) OVER t END AS close_s,
    (CAST(volume AS DOUBLE) - min(volume) OVER t)
      / CASE WHEN max(volume) OVER t - min(volume) OVER t = 0 THEN 1
             ELSE CAST(max(volume) OVER t - min(volume) OVER t AS DOUBLE) END AS volume_s
  FROM clean_bars WINDOW t AS (PARTITION BY ticker)
)
