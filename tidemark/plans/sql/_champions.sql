eligible AS (
  SELECT * FROM (VALUES ('LSTM-Baseline', 0), ('FinBERT-LSTM', 1), ('GRU', 2), ('BiLSTM', 3),
                        ('CNN-LSTM', 4)) AS e(model, ord)
),
champions AS (
  SELECT ticker, model AS model_name, mape_pct FROM (
    SELECT r.*, row_number() OVER (PARTITION BY r.ticker ORDER BY r.mape_pct, e.ord) AS rn
    FROM regr r JOIN eligible e ON e.model = r.model WHERE r.mape_pct IS NOT NULL) AS c
  WHERE rn = 1
)
