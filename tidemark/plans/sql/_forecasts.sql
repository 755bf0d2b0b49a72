fc AS (
  SELECT DISTINCT * FROM model_forecasts WHERE predicted IS NOT NULL AND NOT isnan(predicted)
),
regm AS (
  SELECT model, ticker, count(*) AS n,
         CAST(round(avg(CAST(abs(actual - predicted) AS DECIMAL(38,12))), 4) AS DOUBLE) AS mae_raw,
         avg((actual - predicted) * (actual - predicted)) AS mse_raw,
         avg(abs(actual - predicted) / greatest(abs(actual), 2.220446049250313e-16)) AS mape_raw
  FROM fc WHERE task = 'regression' GROUP BY model, ticker
),
regr AS (
  SELECT model, ticker, n, mae_raw AS mae, round(sqrt(mse_raw), 4) AS rmse,
         round(mape_raw, 6) AS mape, round(mape_raw * 100, 4) AS mape_pct,
         round(1 - mape_raw, 6) AS accuracy
  FROM regm
),
clsacc AS (
  SELECT model, ticker, round(avg(CASE WHEN actual = predicted THEN 1.0 ELSE 0.0 END), 4) AS accuracy
  FROM fc WHERE task = 'direction' GROUP BY model, ticker
)
