WITH {clean_bars}
SELECT ticker, date, close FROM (
  SELECT ticker, date, close, count(*) OVER (PARTITION BY ticker) AS n FROM clean_bars
) AS c WHERE n >= 100
