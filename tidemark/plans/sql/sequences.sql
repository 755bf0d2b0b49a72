WITH {clean_bars}, {scaled_bars},
w AS (
  SELECT ticker, date, close_s AS y,
         list([open_s, high_s, low_s, volume_s]) OVER (PARTITION BY ticker ORDER BY date
           ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS x
  FROM scaled_bars
)
SELECT ticker, date, x, y FROM w WHERE len(x) = 10
