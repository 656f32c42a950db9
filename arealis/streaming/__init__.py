"""Streaming jobs that incrementally update stored tables as traffic exports arrive.

Late data must never be dropped, so a watermark could never evict anything from a state store. Each job therefore uses
its stored table as its state: every micro-batch is aggregated and merged into the affected partitions. The batch ID is
committed atomically with the data, so a batch that is replayed after a restart is applied exactly once.
"""
