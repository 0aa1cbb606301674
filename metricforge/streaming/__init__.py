"""Structured Streaming versions of the incremental reports.

Every stream here writes through a *ledger*: each micro-batch contributes one small folder of
partial sums named by its batch id, and the report is the sum over the ledger. A batch that is
replayed after a failure (same id, same input, same restored state) overwrites its own folder,
so a stop and restart at any point neither loses nor double-counts anything.
"""
