"""Structured Streaming jobs that keep stored tables up to date.

Timing feeds send corrections a day late and no record may be dropped, so none of these jobs uses a watermark.
Their results do not depend on arrival order, batching or restarts. The trade-off is unbounded state: it
is stored on disk, in RocksDB or in tables, and each new season should use a new job folder.
"""
