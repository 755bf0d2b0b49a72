-- round: price_change_1d, price_change_5d, price_change_10d
WITH {clean_bars}
SELECT ticker, date,
       close / nullif(lag(close, 1) OVER w, 0) - 1 AS price_change_1d,
       close / nullif(lag(close, 5) OVER w, 0) - 1 AS price_change_5d,
       close / nullif(lag(close, 10) OVER w, 0) - 1 AS price_change_10d
FROM clean_bars WINDOW w AS (PARTITION BY ticker ORDER BY date)
