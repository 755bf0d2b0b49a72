WITH {valid_ticks},
num AS (
  SELECT msg_offset, ticker, close,
         CASE WHEN json_type(j, '$.open') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(j ->> '$.open' AS DOUBLE) END AS o,
         CASE WHEN json_type(j, '$.high') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(j ->> '$.high' AS DOUBLE) END AS h,
         CASE WHEN json_type(j, '$.low') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(j ->> '$.low' AS DOUBLE) END AS l,
         volume,
         CASE WHEN json_type(j, '$.rsi') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(j ->> '$.rsi' AS DOUBLE) END AS rsi,
         CASE WHEN json_type(j, '$.macd') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(j ->> '$.macd' AS DOUBLE) END AS macd,
         CASE WHEN json_type(j, '$.bb_width') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(j ->> '$.bb_width' AS DOUBLE) END AS bb,
         CASE WHEN json_type(j, '$.price_change_1d') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(j ->> '$.price_change_1d' AS DOUBLE) END AS pc,
         CASE WHEN json_type(j, '$.volatility_10d') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(j ->> '$.volatility_10d' AS DOUBLE) END AS vol
  FROM vt
)
SELECT msg_offset, ticker, close, coalesce(o, close) AS open, coalesce(h, close) AS high,
       coalesce(l, close) AS low, coalesce(volume, 0) AS volume, coalesce(rsi, 0.0) AS rsi,
       coalesce(macd, 0.0) AS macd, coalesce(bb, 0.0) AS bb_width,
       coalesce(pc, 0.0) AS price_change_1d, coalesce(vol, 0.0) AS volatility_10d
FROM num
