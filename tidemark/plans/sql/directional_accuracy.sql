WITH {forecasts},
steps AS (
  SELECT model, ticker,
         sign(actual - lag(actual) OVER w) AS da, sign(predicted - lag(predicted) OVER w) AS dp
  FROM fc WHERE task = 'regression'
  WINDOW w AS (PARTITION BY model, ticker ORDER BY target_date)
)
SELECT model, ticker,
       CASE WHEN count(*) >= 2
            THEN round(sum(CASE WHEN da IS NOT NULL AND da = dp THEN 1 ELSE 0 END) / (count(*) - 1), 4)
       END AS dir_accuracy
FROM steps GROUP BY model, ticker
