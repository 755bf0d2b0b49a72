WITH {headline_scores}
SELECT h.ticker, h.date, CAST(count(*) AS INTEGER) AS headline_count,
       (CAST(sign(sum(CAST(round(s.score * 1000000) AS BIGINT))) * ((2 * abs(sum(CAST(round(s.score * 1000000) AS BIGINT))) + count(s.score)) // NULLIF(2 * count(s.score), 0)) AS DOUBLE) / 1000000.0) AS lexicon_score
FROM headlines h JOIN headline_scores s ON s.headline = h.headline
GROUP BY h.ticker, h.date
