-- round: volatility_10d, volatility_20d
WITH {clean_bars},
r AS (SELECT ticker, date, close / nullif(pc, 0) - 1 AS r FROM ib)
SELECT ticker, date,
       CASE WHEN count(r) OVER w10 = 10 THEN stddev_samp(r) OVER w10 END AS volatility_10d,
       CASE WHEN count(r) OVER w20 = 20 THEN stddev_samp(r) OVER w20 END AS volatility_20d
FROM r
WINDOW w10 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
       w20 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
