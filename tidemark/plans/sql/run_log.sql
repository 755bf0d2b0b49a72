WITH {forecasts},
runs AS (
  SELECT run_id, model, ticker,
         map_from_entries(list_filter([
           {'k': 'mae', 'v': CAST(round(avg(CAST(abs(actual - predicted) AS DECIMAL(38,12))), 4) AS DOUBLE)},
           {'k': 'rmse', 'v': round(sqrt(avg((actual - predicted) * (actual - predicted))), 4)},
           {'k': 'mape', 'v': round(avg(abs(actual - predicted)
                                        / greatest(abs(actual), 2.220446049250313e-16)), 6)},
           {'k': 'mape_pct', 'v': round(avg(abs(actual - predicted)
                                        / greatest(abs(actual), 2.220446049250313e-16)) * 100, 4)}
         ], lambda e: e.v IS NOT NULL)) AS metrics
  FROM fc WHERE task = 'regression' GROUP BY run_id, model, ticker
  UNION ALL
  SELECT run_id, model, ticker,
         MAP {'accuracy': round(avg(CASE WHEN actual = predicted THEN 1.0 ELSE 0.0 END), 4)}
  FROM fc WHERE task = 'direction' GROUP BY run_id, model, ticker
)
SELECT run_id, model || '_' || ticker AS run_name, model, ticker, metrics FROM runs
