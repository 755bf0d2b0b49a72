WITH {latest_titles},
days AS (
  SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2025-07-01', DATE '2025-12-31',
                                                      INTERVAL 1 DAY) AS g(d)
  WHERE isodow(d) <= 5
)
SELECT t.ticker, days.date, t.headlines, CAST(len(t.headlines) AS INTEGER) AS headline_count
FROM latest_titles t CROSS JOIN days
