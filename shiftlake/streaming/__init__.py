"""Structured Streaming versions of the warehouse jobs.

Punch corrections can arrive arbitrarily late, so no watermark could safely expire state. State is
therefore kept in warehouse tables rather than in executor memory, and each micro-batch is merged
idempotently. Combined with Spark's checkpointed offsets, this gives exactly-once results.
"""
