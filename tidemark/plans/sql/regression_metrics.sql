WITH {forecasts}
SELECT model, ticker, n, mae, rmse, mape, mape_pct, accuracy FROM regr
