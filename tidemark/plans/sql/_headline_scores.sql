news_items AS (
  SELECT fetch_id, ticker, fetched_at, i AS pos,
         regexp_replace(news[i].content.title, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS title,
         news[i].content.pub_date AS pub_date
  FROM (SELECT *, generate_subscripts(news, 1) AS i FROM news_fetches WHERE news IS NOT NULL) AS e
),
headlines AS (
  SELECT DISTINCT ticker, CAST(coalesce(pub_date, fetched_at) AS DATE) AS date, title AS headline
  FROM news_items WHERE title IS NOT NULL AND title <> ''
),
score_texts AS (SELECT headline FROM headlines),
{text_scores}
