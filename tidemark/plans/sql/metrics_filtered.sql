WITH {forecasts}
SELECT CAST(row_number() OVER (ORDER BY mape, model, ticker) AS INTEGER) AS rank,
       model, ticker, mae, mape, rmse
FROM regr
