-- All silver trades, once each, after the whole input streamed in.
SELECT * FROM silver_trades
