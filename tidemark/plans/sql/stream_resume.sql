WITH {valid_ticks}, {tick_fields}
SELECT msg_offset, ticker, n_seen, last10 FROM tick_pos
