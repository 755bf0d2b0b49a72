SELECT CAST(row_number() OVER (ORDER BY date DESC, ticker) AS INTEGER) AS rank, ticker, date
FROM (SELECT DISTINCT ticker, date FROM prediction_store
      WHERE actual_close IS NULL AND date < DATE '2026-01-01') AS c
ORDER BY date DESC, ticker LIMIT 50
