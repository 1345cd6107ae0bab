"""Structured Streaming jobs that update tables incrementally as files land.

Reports are restated and logs are backfilled weeks later, so late data is never dropped and state
cannot expire. State is therefore kept in date-partitioned tables instead of the executors' state
stores: each micro-batch reads and rewrites only the affected partitions, and its changes are
committed atomically with its batch ID.
"""
