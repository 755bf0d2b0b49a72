-- round: value
WITH {clean_bars},
pc AS (SELECT ticker, date, close,
              close / CASE WHEN lag(close) OVER w <> 0 THEN lag(close) OVER w END - 1 AS price_change_1d
       FROM clean_bars WINDOW w AS (PARTITION BY ticker ORDER BY date))
SELECT ticker, date, 'close' AS feature, close AS value FROM pc
UNION ALL
SELECT ticker, date, 'price_change_1d', price_change_1d FROM pc WHERE price_change_1d IS NOT NULL
