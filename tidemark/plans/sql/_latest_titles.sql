latest_fetch AS (
  SELECT ticker, news FROM (
    SELECT ticker, news, row_number() OVER (PARTITION BY ticker
                                            ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM news_fetches) AS r WHERE rn = 1
),
latest_titles AS (
  SELECT ticker,
         list_filter(list_transform(coalesce(news, []),
                       lambda x: regexp_replace(x.content.title,
                              '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')),
                     lambda t: t IS NOT NULL AND t <> '') AS headlines
  FROM latest_fetch
)
