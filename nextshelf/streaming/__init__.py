"""Structured Streaming jobs that consume the change feed.

Events and duplicates may arrive arbitrarily late, so by default no job sets a watermark and state
is kept in RocksDB indefinitely. If lateness is bounded, use ``forget_after`` to limit state size.
"""
