SELECT fetch_id, ticker, fetched_at,
       list_filter(list_transform(coalesce(news, []),
                     lambda x: regexp_replace(x.content.title,
                                              '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')),
                   lambda t: t IS NOT NULL AND t <> '') AS headlines
FROM news_fetches
