WITH {forecasts}
SELECT model, ticker, mae FROM regr ORDER BY mae, model, ticker LIMIT 1
