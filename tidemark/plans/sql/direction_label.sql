WITH {clean_bars}
SELECT ticker, date,
       CAST(CASE WHEN lead(close) OVER (PARTITION BY ticker ORDER BY date) > close THEN 1 ELSE 0 END
            AS INTEGER) AS direction
FROM clean_bars
