WITH {headline_scores}
SELECT ticker, date, list_sort(list(headline)) AS headlines,
       CAST(count(*) AS INTEGER) AS headline_count
FROM headlines GROUP BY ticker, date
