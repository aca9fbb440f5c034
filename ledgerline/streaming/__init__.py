"""Structured Streaming versions of the incremental jobs.

Each job reads appended raw rows or export lines as a stream, keeps its
progress in a checkpoint folder, and writes through sinks that make a
replayed micro-batch harmless: file sinks with a commit log, keyed merges,
or report snapshots versioned by batch id.
"""
