-- round: macd, macd_signal, macd_hist
WITH {clean_bars},
l AS (SELECT ticker, date, list(close) OVER (PARTITION BY ticker ORDER BY date
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS xs FROM clean_bars),
m AS (SELECT ticker, date,
        list_reduce(xs, lambda a, x: a * (1 - 2.0 / 13) + x * (2.0 / 13))
        - list_reduce(xs, lambda a, x: a * (1 - 2.0 / 27) + x * (2.0 / 27)) AS macd FROM l),
s AS (SELECT ticker, date, macd, list(macd) OVER (PARTITION BY ticker ORDER BY date
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ms FROM m)
SELECT ticker, date, macd, list_reduce(ms, lambda a, x: a * 0.8 + x * 0.2) AS macd_signal,
       macd - list_reduce(ms, lambda a, x: a * 0.8 + x * 0.2) AS macd_hist
FROM s
