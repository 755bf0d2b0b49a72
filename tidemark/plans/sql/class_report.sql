-- round: precision, recall, f1
WITH {forecasts}, {confusion}
SELECT model, ticker, 'Down' AS label, p0 AS precision, r0 AS recall, f0 AS f1, act0 AS support FROM prf
UNION ALL
SELECT model, ticker, 'Up', p1, r1, f1, act1 FROM prf
UNION ALL
SELECT model, ticker, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM prf
UNION ALL
SELECT model, ticker, 'weighted avg', (p0 * act0 + p1 * act1) / n, (r0 * act0 + r1 * act1) / n,
       (f0 * act0 + f1 * act1) / n, n FROM prf
