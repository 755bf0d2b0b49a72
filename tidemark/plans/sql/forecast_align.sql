-- round: error
WITH {clean_bars}, {forecasts}
SELECT f.model, f.ticker, f.target_date AS date, b.close AS bar_close, f.predicted,
       b.close - f.predicted AS error
FROM fc f JOIN clean_bars b ON b.ticker = f.ticker AND b.date = f.target_date
WHERE f.task = 'regression'
