-- round: ema_9, ema_21, ema_50
WITH {clean_bars},
l AS (SELECT ticker, date, list(close) OVER (PARTITION BY ticker ORDER BY date
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS xs FROM clean_bars)
SELECT ticker, date,
       list_reduce(xs, lambda a, x: a * (1 - 2.0 / 10) + x * (2.0 / 10)) AS ema_9,
       list_reduce(xs, lambda a, x: a * (1 - 2.0 / 22) + x * (2.0 / 22)) AS ema_21,
       list_reduce(xs, lambda a, x: a * (1 - 2.0 / 51) + x * (2.0 / 51)) AS ema_50
FROM l
