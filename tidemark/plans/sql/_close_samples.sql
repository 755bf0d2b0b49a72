cur_closes AS (
  SELECT ticker, close AS value FROM ticks
  WHERE ticker IN (SELECT ticker FROM ticks GROUP BY ticker HAVING count(*) >= 20)
),
ref_closes AS (SELECT ticker, close AS value FROM clean_bars),
vals AS (
  SELECT ticker, value, sum(r) AS r, sum(c) AS c FROM (
    SELECT ticker, value, 1 AS r, 0 AS c FROM ref_closes
    UNION ALL SELECT ticker, value, 0, 1 FROM cur_closes) AS u
  WHERE ticker IN (SELECT ticker FROM ref_closes) AND ticker IN (SELECT ticker FROM cur_closes)
  GROUP BY ticker, value
),
cdf AS (
  SELECT ticker, value,
         sum(r) OVER w / sum(r) OVER (PARTITION BY ticker) AS fr,
         sum(c) OVER w / sum(c) OVER (PARTITION BY ticker) AS fc,
         lead(value) OVER (PARTITION BY ticker ORDER BY value) - value AS gap,
         sum(r) OVER (PARTITION BY ticker) AS n, sum(c) OVER (PARTITION BY ticker) AS m
  FROM vals WINDOW w AS (PARTITION BY ticker ORDER BY value
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
