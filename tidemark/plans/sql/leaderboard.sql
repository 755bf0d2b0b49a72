WITH {forecasts},
res AS (
  SELECT 'regression' AS type, model, ticker, mae, rmse, mape_pct, CAST(NULL AS DOUBLE) AS accuracy FROM regr
  UNION ALL
  SELECT 'classification', model, ticker, NULL, NULL, NULL, accuracy FROM clsacc
)
SELECT CAST(row_number() OVER (ORDER BY mae ASC NULLS LAST, model, ticker) AS INTEGER) AS rank,
       type, model, ticker, mae, rmse, mape_pct, accuracy
FROM res
