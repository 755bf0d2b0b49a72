WITH {clean_bars}, {headline_scores},
daily AS (
  SELECT h.ticker, h.date, (CAST(sign(sum(CAST(round(s.score * 1000000) AS BIGINT))) * ((2 * abs(sum(CAST(round(s.score * 1000000) AS BIGINT))) + count(s.score)) // NULLIF(2 * count(s.score), 0)) AS DOUBLE) / 1000000.0) AS s
  FROM headlines h JOIN headline_scores s ON s.headline = h.headline
  GROUP BY h.ticker, h.date
),
j AS (SELECT b.ticker, b.date, b.close, d.s FROM clean_bars b
      LEFT JOIN daily d ON d.ticker = b.ticker AND d.date = b.date)
SELECT ticker, date, close,
       coalesce(last_value(s IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(s IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date
                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING),
                0.0) AS lexicon_score
FROM j
