"""Incremental jobs: micro-batches land replayably, then only touched symbol buckets are recomputed."""
