"""Streaming consumers that update tables incrementally as data arrives.

Reports can be restated months later, so no watermark is safe and late rows must never be dropped.
State is therefore persisted in tables rather than executor memory, and each micro-batch is merged
idempotently: duplicates, arrival order and replays after a restart do not affect the result.
"""
