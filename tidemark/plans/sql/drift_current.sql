WITH {valid_ticks}, {tick_fields},
b AS (SELECT msg_offset, ticker, close, (n_seen - 1) // 100 AS block FROM tick_pos),
bc AS (SELECT *, count(*) OVER (PARTITION BY ticker, block) AS nb,
              lag(close) OVER (PARTITION BY ticker, block ORDER BY msg_offset) AS pc FROM b),
r AS (SELECT *, CASE WHEN pc IS NULL OR pc = 0 THEN 0.0 ELSE close / pc - 1 END AS ret FROM bc)
SELECT msg_offset, ticker, block, close, ret, abs(ret) AS volatility FROM r WHERE nb >= 20
