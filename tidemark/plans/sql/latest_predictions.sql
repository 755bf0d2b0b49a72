SELECT ticker, date, predicted_close, actual_close, sentiment_score, model_used, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY created_at DESC, date DESC) AS rn
  FROM prediction_store) AS r
WHERE rn = 1
