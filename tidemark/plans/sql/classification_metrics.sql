WITH {forecasts}, {confusion}
SELECT model, ticker, round(correct / n, 4) AS accuracy,
       round((f0 * act0 + f1 * act1) / n, 4) AS f1
FROM prf
