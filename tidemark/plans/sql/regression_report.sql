-- round: mean_error, mae, mape, error_std, p05, p95
WITH f AS (
  SELECT DISTINCT * FROM model_forecasts WHERE task = 'regression' AND predicted IS NOT NULL
),
e AS (
  SELECT model, ticker, actual,
         CASE WHEN target_date < DATE '2025-07-01' THEN 'reference' ELSE 'current' END AS period,
         actual - predicted AS err
  FROM f
)
SELECT model, ticker, period, count(*) AS n, avg(err) AS mean_error, avg(abs(err)) AS mae,
       avg(abs(err) / CASE WHEN actual <> 0 THEN abs(actual) END) AS mape,
       stddev_samp(err) AS error_std,
       quantile_cont(err, 0.05) AS p05, quantile_cont(err, 0.95) AS p95
FROM e GROUP BY model, ticker, period
