WITH {forecasts}
SELECT CAST(row_number() OVER (ORDER BY accuracy DESC, model, ticker) AS INTEGER) AS rank,
       model, ticker, accuracy
FROM clsacc
