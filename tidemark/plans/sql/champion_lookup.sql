WITH {valid_ticks}, {tick_fields},
fc AS (SELECT DISTINCT * FROM model_forecasts WHERE predicted IS NOT NULL AND NOT isnan(predicted)),
eligible AS (
  SELECT * FROM (VALUES ('LSTM-Baseline', 0), ('FinBERT-LSTM', 1), ('GRU', 2), ('BiLSTM', 3),
                        ('CNN-LSTM', 4)) AS e(model, ord)
),
scores AS (
  SELECT f.model, f.ticker, e.ord,
         avg(abs(f.actual - f.predicted) / CASE WHEN f.actual <> 0 THEN abs(f.actual) END) AS s
  FROM fc f JOIN eligible e ON e.model = f.model WHERE f.task = 'regression'
  GROUP BY f.model, f.ticker, e.ord
),
best AS (
  SELECT ticker, model FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY s, ord) AS rn
    FROM scores WHERE s IS NOT NULL) AS r WHERE rn = 1
)
SELECT t.ticker, coalesce(b.model, 'GRU') AS model_name
FROM (SELECT DISTINCT ticker FROM ticks) AS t LEFT JOIN best b ON b.ticker = t.ticker
