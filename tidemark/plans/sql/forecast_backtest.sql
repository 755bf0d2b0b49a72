WITH {clean_bars},
days AS (
  SELECT f.*, b.close / b.pc AS hold, f.predicted > b.pc AS held,
         CASE WHEN f.predicted > b.pc THEN b.close / b.pc ELSE 1 END AS gain
  FROM (SELECT DISTINCT model, ticker, target_date, predicted FROM model_forecasts
        WHERE task = 'regression' AND isfinite(actual) AND isfinite(predicted)) AS f
  JOIN ib b ON b.ticker = f.ticker AND b.date = f.target_date
  WHERE b.close > 0 AND b.pc > 0
),
curve AS (
  SELECT *, product(gain) OVER (PARTITION BY model, ticker ORDER BY target_date) AS level FROM days
),
peaks AS (
  SELECT *, greatest(1, max(level) OVER (PARTITION BY model, ticker ORDER BY target_date)) AS peak FROM curve
)
SELECT model, ticker, count(*) AS days, CAST(count_if(held) AS BIGINT) AS days_held,
       product(gain) AS growth, product(hold) AS hold_growth, min(level / peak) AS trough
FROM peaks GROUP BY model, ticker
