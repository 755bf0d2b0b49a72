WITH {clean_bars}, {headline_scores}, {latest_titles},
per_ticker AS (
  SELECT u.ticker, (CAST(sign(sum(CAST(round(s.score * 1000000) AS BIGINT))) * ((2 * abs(sum(CAST(round(s.score * 1000000) AS BIGINT))) + count(s.score)) // NULLIF(2 * count(s.score), 0)) AS DOUBLE) / 1000000.0) AS lexicon_score
  FROM (SELECT ticker, unnest(headlines) AS headline FROM latest_titles) AS u
  JOIN headline_scores s ON s.headline = u.headline
  GROUP BY u.ticker
)
SELECT b.ticker, b.date, coalesce(p.lexicon_score, 0.0) AS lexicon_score
FROM clean_bars b LEFT JOIN per_ticker p ON p.ticker = b.ticker
