WITH {forecasts},
steps AS (
  SELECT model, ticker,
         sign(actual - lag(actual) OVER w) AS da, sign(predicted - lag(predicted) OVER w) AS dp
  FROM fc WHERE task = 'regression'
  WINDOW w AS (PARTITION BY model, ticker ORDER BY target_date)
),
dir AS (
  SELECT model, ticker,
         CASE WHEN count(*) >= 2
              THEN round(sum(CASE WHEN da IS NOT NULL AND da = dp THEN 1 ELSE 0 END) / (count(*) - 1), 4)
         END AS dir_accuracy
  FROM steps GROUP BY model, ticker
),
trained AS (
  SELECT model, ticker, max(produced_at) AS trained_at FROM fc WHERE task = 'regression'
  GROUP BY model, ticker
)
SELECT r.model AS model_name, r.ticker, CAST(r.mae AS DECIMAL(12,4)) AS mae,
       TRY_CAST(r.mape AS DECIMAL(10,8)) AS mape, CAST(r.rmse AS DECIMAL(12,4)) AS rmse,
       CAST(d.dir_accuracy AS DECIMAL(6,4)) AS dir_accuracy, t.trained_at
FROM regr r LEFT JOIN dir d ON d.model = r.model AND d.ticker = r.ticker
JOIN trained t ON t.model = r.model AND t.ticker = r.ticker
