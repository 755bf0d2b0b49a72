parsed AS (
  SELECT msg_offset, payload, try_cast(payload AS JSON) AS j FROM tick_messages
),
typed AS (
  SELECT msg_offset, payload, j,
         CASE WHEN json_type(j, '$.ticker') = 'VARCHAR' THEN upper(trim(j ->> '$.ticker')) END AS ticker,
         CASE WHEN json_type(j, '$.date') = 'VARCHAR' AND regexp_full_match(j ->> '$.date', '\d{4}-\d{2}-\d{2}')
              THEN try_strptime(j ->> '$.date', '%Y-%m-%d')::DATE END AS date,
         CASE WHEN json_type(j, '$.close') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN CAST(j ->> '$.close' AS DOUBLE) END AS close,
         CASE WHEN json_type(j, '$.volume') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN CAST(CAST(j ->> '$.volume' AS DOUBLE) AS BIGINT) END AS volume,
         CASE WHEN json_type(j, '$.ingested_at') = 'VARCHAR'
              THEN try_cast(j ->> '$.ingested_at' AS TIMESTAMP) END AS ingested_at
  FROM parsed WHERE json_type(j) = 'OBJECT'
),
valid_all AS (
  SELECT * FROM typed
  WHERE ticker IS NOT NULL AND length(ticker) > 0 AND date IS NOT NULL AND close IS NOT NULL
    AND ingested_at IS NOT NULL
),
vt AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY payload ORDER BY msg_offset) AS copy_no FROM valid_all
  ) AS c WHERE copy_no = 1
)
