-- round: atr
WITH {clean_bars},
tr AS (SELECT ticker, date, CASE WHEN pc IS NULL THEN high - low
              ELSE greatest(high - low, abs(high - pc), abs(low - pc)) END AS tr FROM ib),
l AS (SELECT ticker, date, list(tr) OVER (PARTITION BY ticker ORDER BY date
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS xs FROM tr)
SELECT ticker, date, list_reduce(xs, lambda a, x: a * (13.0 / 14) + x / 14.0) AS atr FROM l
