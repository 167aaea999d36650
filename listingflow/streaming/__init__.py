"""Streaming jobs that incrementally update a stored table as input arrives.

Rows can be late, duplicated or out of order, and none may be dropped, so these jobs do not set
watermarks. Each produces the same final table regardless of micro-batch boundaries or restarts.
"""
