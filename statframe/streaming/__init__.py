"""Structured Streaming jobs: typed ledger ingest and running aggregates.

Every job keeps its progress (offsets and state) in a checkpoint under the
session's shared work folder, so a restart neither loses nor repeats rows.
"""
