WITH {clean_bars},
daily AS (
  WITH {headline_scores}
  SELECT h.ticker, h.date, CAST(count(*) AS INTEGER) AS headline_count,
         (CAST(sign(sum(CAST(round(s.score * 1000000) AS BIGINT))) * ((2 * abs(sum(CAST(round(s.score * 1000000) AS BIGINT))) + count(s.score)) // NULLIF(2 * count(s.score), 0)) AS DOUBLE) / 1000000.0) AS lexicon_score
  FROM headlines h JOIN headline_scores s ON s.headline = h.headline
  GROUP BY h.ticker, h.date
),
returns AS (
  SELECT ticker, date, t, close / nullif(pc, 0) - 1 AS change FROM ib
),
sessions AS (
  SELECT ticker, session, avg(lexicon_score) AS score FROM (
    SELECT d.ticker, d.lexicon_score,
           (SELECT min(b.date) FROM clean_bars b WHERE b.ticker = d.ticker AND b.date >= d.date) AS session
    FROM daily d) AS placed
  WHERE session IS NOT NULL GROUP BY ticker, session
),
pairs AS (
  SELECT s.ticker, CAST(r.t - h.t AS INTEGER) AS lag, s.score, r.change
  FROM sessions s JOIN returns h ON h.ticker = s.ticker AND h.date = s.session
  JOIN returns r ON r.ticker = h.ticker AND r.t BETWEEN h.t AND h.t + 5
  WHERE r.change IS NOT NULL AND s.score IS NOT NULL
)
SELECT ticker, lag, count(*) AS pairs,
       CASE WHEN min(score) < max(score) AND min(change) < max(change) THEN corr(score, change) END AS correlation
FROM pairs GROUP BY ticker, lag HAVING count(*) >= 30
