WITH {clean_bars},
i AS (SELECT ticker, date, row_number() OVER (PARTITION BY ticker ORDER BY date) - 1 AS idx,
             count(*) OVER (PARTITION BY ticker) AS n FROM clean_bars),
kv AS (SELECT *, floor(0.85 * n) AS k FROM i)
SELECT ticker, date,
       CASE WHEN idx < floor(0.9 * k) THEN 'train' WHEN idx < k THEN 'validation' ELSE 'test' END
         AS split
FROM kv
