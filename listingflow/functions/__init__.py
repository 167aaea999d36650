"""Column expressions, and the rule lists behind them. Nothing here reads data or starts a job.

The larger expressions take column names and are cached, since assembling one takes hundreds of
calls into the JVM and a stream would otherwise repeat them for every batch.
"""
