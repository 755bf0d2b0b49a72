tick_heads AS (
  SELECT msg_offset, regexp_replace(h, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS headline
  FROM (SELECT msg_offset, unnest(headlines) AS h FROM ticks) AS u
),
score_texts AS (SELECT headline FROM tick_heads WHERE headline IS NOT NULL AND headline <> ''),
{text_scores},
tick_sent AS (
  SELECT t.msg_offset, CAST(count(s.headline) AS INTEGER) AS n_headlines,
         coalesce((CAST(sign(sum(CAST(round(s.score * 1000000) AS BIGINT))) * ((2 * abs(sum(CAST(round(s.score * 1000000) AS BIGINT))) + count(s.score)) // NULLIF(2 * count(s.score), 0)) AS DOUBLE) / 1000000.0), 0.0) AS sentiment
  FROM ticks t
  LEFT JOIN tick_heads h ON h.msg_offset = t.msg_offset AND h.headline <> ''
  LEFT JOIN headline_scores s ON s.headline = h.headline
  GROUP BY t.msg_offset
)
