cm AS (
  SELECT model, ticker, count(*) AS n,
         count(*) FILTER (WHERE actual = predicted) AS correct,
         count(*) FILTER (WHERE actual = 0 AND predicted = 0) AS tp0,
         count(*) FILTER (WHERE actual = 1 AND predicted = 1) AS tp1,
         count(*) FILTER (WHERE predicted = 0) AS pred0,
         count(*) FILTER (WHERE predicted = 1) AS pred1,
         count(*) FILTER (WHERE actual = 0) AS act0,
         count(*) FILTER (WHERE actual = 1) AS act1
  FROM fc WHERE task = 'direction' GROUP BY model, ticker
),
pr AS (
  SELECT *, CASE WHEN pred0 = 0 THEN 0.0 ELSE tp0 / pred0 END AS p0,
            CASE WHEN act0 = 0 THEN 0.0 ELSE tp0 / act0 END AS r0,
            CASE WHEN pred1 = 0 THEN 0.0 ELSE tp1 / pred1 END AS p1,
            CASE WHEN act1 = 0 THEN 0.0 ELSE tp1 / act1 END AS r1
  FROM cm
),
prf AS (
  SELECT *, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
            CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1
  FROM pr
)
