WITH {forecasts}, {champions},
newest AS (SELECT max(produced_at) AS t FROM fc),
old_m AS (
  SELECT model, ticker,
         round(avg(abs(actual - predicted) / greatest(abs(actual), 2.220446049250313e-16)) * 100, 4)
           AS mape_pct
  FROM fc WHERE task = 'regression' AND produced_at < (SELECT t FROM newest)
  GROUP BY model, ticker
),
old_c AS (
  SELECT ticker, model AS model_name, mape_pct FROM (
    SELECT r.*, row_number() OVER (PARTITION BY r.ticker ORDER BY r.mape_pct, e.ord) AS rn
    FROM old_m r JOIN eligible e ON e.model = r.model WHERE r.mape_pct IS NOT NULL) AS c
  WHERE rn = 1
)
SELECT ticker, model_name, mape_pct, TIMESTAMP '2026-01-01 00:00:00' AS promoted_at FROM champions
UNION ALL
SELECT ticker, model_name, mape_pct, TIMESTAMP '2025-12-31 00:00:00' FROM old_c
WHERE ticker NOT IN (SELECT ticker FROM champions)
