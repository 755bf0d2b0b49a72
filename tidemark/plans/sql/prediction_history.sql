SELECT ticker, date, CAST(rank AS INTEGER) AS rank, predicted_close, actual_close, model_used FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rank
  FROM (SELECT DISTINCT * FROM prediction_store) AS d WHERE actual_close IS NOT NULL) AS r
WHERE rank <= 30
