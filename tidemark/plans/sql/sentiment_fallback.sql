WITH {headline_scores},
days AS (
  SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2025-12-01', DATE '2025-12-31',
                                                      INTERVAL 1 DAY) AS g(d)
  WHERE isodow(d) <= 5
)
SELECT u.ticker, days.date, CAST([] AS VARCHAR[]) AS headlines, 0 AS headline_count,
       0.0 AS lexicon_score
FROM (SELECT DISTINCT ticker FROM universe
      WHERE ticker NOT IN (SELECT ticker FROM headlines)) AS u CROSS JOIN days
