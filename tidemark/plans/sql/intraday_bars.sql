WITH {valid_ticks}
SELECT ticker, date_trunc('minute', ingested_at) AS minute,
       first(close ORDER BY ingested_at, msg_offset) AS open, max(close) AS high, min(close) AS low,
       last(close ORDER BY ingested_at, msg_offset) AS close, count(*) AS ticks,
       last(CASE WHEN json_type(j, '$.volume') IN ('UBIGINT', 'BIGINT') THEN volume END
            ORDER BY ingested_at, msg_offset) AS day_volume
FROM vt WHERE close > 0
GROUP BY ticker, date_trunc('minute', ingested_at)
