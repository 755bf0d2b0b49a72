SELECT coalesce(CAST(max(produced_at) AS DATE), DATE '2020-01-01') AS last_training_date
FROM model_forecasts
