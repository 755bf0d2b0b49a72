ticks AS (
  SELECT msg_offset, ticker, date, close, volume, ingested_at,
         CASE WHEN json_type(j, '$.headlines') = 'ARRAY'
              THEN json_extract_string(j, '$.headlines[*]') ELSE CAST([] AS VARCHAR[]) END
           AS headlines
  FROM vt
),
tick_pos AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY msg_offset) AS n_seen,
         list(close) OVER (PARTITION BY ticker ORDER BY msg_offset
                           ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS last10
  FROM ticks
)
