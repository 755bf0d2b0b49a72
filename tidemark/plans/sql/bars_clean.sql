WITH {clean_bars}
SELECT ticker, date, open, high, low, close, volume FROM clean_bars
