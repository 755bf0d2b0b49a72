WITH last AS (
  SELECT coalesce(CAST(max(produced_at) AS DATE), DATE '2020-01-01') AS d FROM model_forecasts
)
SELECT last.d AS last_training_date,
       (SELECT count(*) FROM prediction_store p
        WHERE p.actual_close IS NOT NULL AND p.date > last.d) AS new_rows,
       (SELECT count(*) FROM prediction_store p
        WHERE p.actual_close IS NOT NULL AND p.date > last.d) >= 30 AS retrain
FROM last
