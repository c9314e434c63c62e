"""Structured Streaming jobs: checks re-evaluated as data arrives, and the
definitions kept current from their change feed.

Every job writes each micro-batch's output through
:class:`vigil.sources.stores.BatchSink`, keyed by batch id, and keeps its
progress in a checkpoint, so a restart neither loses nor double-counts rows
and a replayed batch adds nothing.
"""
