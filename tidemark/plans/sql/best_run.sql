WITH {forecasts}, {champions},
runs AS (
  SELECT model, ticker, run_id,
         round(avg(abs(actual - predicted) / greatest(abs(actual), 2.220446049250313e-16)) * 100, 4)
           AS mape_pct
  FROM fc WHERE task = 'regression' GROUP BY model, ticker, run_id
)
SELECT ticker, model, run_id, mape_pct FROM (
  SELECT r.*, row_number() OVER (PARTITION BY r.ticker ORDER BY r.mape_pct, r.run_id) AS rn
  FROM runs r JOIN champions c ON c.ticker = r.ticker AND c.model_name = r.model) AS q
WHERE rn = 1
