-- round: bb_upper, bb_mid, bb_lower, bb_width
WITH {clean_bars},
b AS (SELECT ticker, date, t, avg(close) OVER w AS mid, stddev_samp(close) OVER w AS sd FROM ib
      WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT ticker, date,
       CASE WHEN t >= 19 THEN mid + 2 * sd END AS bb_upper,
       CASE WHEN t >= 19 THEN mid END AS bb_mid,
       CASE WHEN t >= 19 THEN mid - 2 * sd END AS bb_lower,
       CASE WHEN t >= 19 AND mid <> 0 THEN (4 * sd) / mid END AS bb_width
FROM b
