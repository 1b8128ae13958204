SELECT * FROM resolved_positions
