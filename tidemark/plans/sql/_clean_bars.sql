clean_bars AS (
  SELECT ticker, date, open, high, low, close, volume FROM (
    SELECT ticker, CAST(bar_time AS DATE) AS date, open, high, low, close, volume,
           row_number() OVER (PARTITION BY ticker, CAST(bar_time AS DATE)
                              ORDER BY fetched_at DESC, close DESC, volume DESC,
                                       open DESC, high DESC, low DESC) AS rn
    FROM price_bars
    WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
      AND volume IS NOT NULL AND NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low)
      AND NOT isnan(close)
  ) AS ranked WHERE rn = 1
),
ib AS (
  SELECT *, row_number() OVER w - 1 AS t, lag(close) OVER w AS pc
  FROM clean_bars WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
