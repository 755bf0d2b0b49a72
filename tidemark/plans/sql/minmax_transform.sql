-- round: open_s, high_s, low_s, close_s, volume_s
WITH {clean_bars}, {scaled_bars}
SELECT ticker, date, open_s, high_s, low_s, close_s, volume_s FROM scaled_bars
