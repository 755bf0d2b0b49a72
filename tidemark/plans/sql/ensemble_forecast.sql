WITH f AS (
  SELECT DISTINCT model, ticker, target_date, actual, predicted FROM model_forecasts
  WHERE task = 'regression' AND isfinite(predicted)
),
earlier AS (
  SELECT f.model, f.ticker, f.target_date, f.predicted, abs(g.actual - g.predicted) AS error,
         row_number() OVER (PARTITION BY f.model, f.ticker, f.target_date ORDER BY g.target_date DESC) AS back
  FROM f JOIN f AS g ON g.model = f.model AND g.ticker = f.ticker AND g.target_date < f.target_date
  WHERE isfinite(g.actual)
),
judged AS (
  SELECT model, ticker, target_date, predicted, 1 / greatest(avg(error), 0.000001) AS weight
  FROM earlier WHERE back <= 20
  GROUP BY model, ticker, target_date, predicted HAVING count(*) = 20
)
SELECT ticker, target_date, CAST(count(*) AS INTEGER) AS models,
       sum(weight * predicted) / sum(weight) AS predicted,
       first(model ORDER BY weight DESC, model) AS top_model
FROM judged GROUP BY ticker, target_date
