WITH known AS (
  SELECT p.ticker, p.date, CAST(b.bar_time AS DATE) AS bar_date, b.close,
         row_number() OVER (PARTITION BY p.ticker, p.date, CAST(b.bar_time AS DATE)
                            ORDER BY b.fetched_at DESC, b.close DESC) AS version
  FROM (SELECT DISTINCT ticker, date, created_at FROM prediction_store) AS p
  JOIN price_bars b ON b.ticker = p.ticker AND b.fetched_at <= p.created_at
  WHERE b.volume IS NOT NULL AND NOT isnan(b.open) AND NOT isnan(b.high) AND NOT isnan(b.low)
    AND NOT isnan(b.close)
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY bar_date DESC) AS back
  FROM known WHERE version = 1
),
prices AS (
  SELECT ticker, date, max(bar_date) AS bar_date, max(close) FILTER (back = 1) AS close,
         max(close) FILTER (back = 1) / nullif(max(close) FILTER (back = 6), 0) - 1 AS price_change_5d
  FROM placed GROUP BY ticker, date
),
news AS (
  SELECT p.ticker, p.date, n.fetched_at AS news_at,
         len(list_distinct(list_filter(list_transform(coalesce(n.news, []),
             lambda i: trim(i.content.title, E' \t\n\r\f\x0B')), lambda t: t <> ''))) AS headlines
  FROM (SELECT DISTINCT ticker, date, created_at FROM prediction_store) AS p
  JOIN news_fetches n ON n.ticker = p.ticker AND n.fetched_at <= p.created_at
  QUALIFY row_number() OVER (PARTITION BY p.ticker, p.date ORDER BY n.fetched_at DESC, n.fetch_id DESC) = 1
)
SELECT p.ticker, p.date, p.created_at, k.bar_date, k.close, k.price_change_5d, n.news_at,
       CAST(coalesce(n.headlines, 0) AS INTEGER) AS headlines
FROM prediction_store p
LEFT JOIN prices k ON k.ticker = p.ticker AND k.date = p.date
LEFT JOIN news n ON n.ticker = p.ticker AND n.date = p.date
