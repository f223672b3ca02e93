"""Structured Streaming forms of ingest, fan-out and the running store.

Every query is checkpointed; sinks are written per micro-batch under the
batch's own label (dynamic partition overwrite), so a micro-batch replayed
after a failure or restart replaces its earlier output instead of adding
to it.
"""
