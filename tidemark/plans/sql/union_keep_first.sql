WITH {headline_scores}, {latest_titles},
past AS (
  SELECT h.ticker, h.date, (CAST(sign(sum(CAST(round(s.score * 1000000) AS BIGINT))) * ((2 * abs(sum(CAST(round(s.score * 1000000) AS BIGINT))) + count(s.score)) // NULLIF(2 * count(s.score), 0)) AS DOUBLE) / 1000000.0) AS lexicon_score
  FROM headlines h JOIN headline_scores s ON s.headline = h.headline
  GROUP BY h.ticker, h.date
),
per_ticker AS (
  SELECT t.ticker, coalesce(p.s, 0.0) AS lexicon_score FROM latest_titles t LEFT JOIN (
    SELECT u.ticker, (CAST(sign(sum(CAST(round(s.score * 1000000) AS BIGINT))) * ((2 * abs(sum(CAST(round(s.score * 1000000) AS BIGINT))) + count(s.score)) // NULLIF(2 * count(s.score), 0)) AS DOUBLE) / 1000000.0) AS s
    FROM (SELECT ticker, unnest(headlines) AS headline FROM latest_titles) AS u
    JOIN headline_scores s ON s.headline = u.headline GROUP BY u.ticker) AS p
  ON p.ticker = t.ticker
),
days AS (
  SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2025-07-01', DATE '2025-12-31',
                                                      INTERVAL 1 DAY) AS g(d)
  WHERE isodow(d) <= 5
),
cal AS (SELECT p.ticker, days.date, p.lexicon_score FROM per_ticker p CROSS JOIN days)
SELECT ticker, date, lexicon_score, 'past' AS source FROM past
UNION ALL
SELECT c.ticker, c.date, c.lexicon_score, 'calendar' FROM cal c
WHERE NOT EXISTS (SELECT 1 FROM past p WHERE p.ticker = c.ticker AND p.date = c.date)
