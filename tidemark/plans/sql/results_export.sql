WITH {forecasts}
SELECT 'regression' AS type, model, ticker, mae, rmse, mape_pct, CAST(NULL AS DOUBLE) AS accuracy
FROM regr
UNION ALL
SELECT 'classification', model, ticker, NULL, NULL, NULL, accuracy FROM clsacc
