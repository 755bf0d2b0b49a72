WITH {clean_bars}
SELECT ticker, count(*) AS n_bars, min(date) AS first_date, max(date) AS last_date
FROM clean_bars GROUP BY ticker
