"""Structured Streaming jobs: keyed upserts, stateful occupancy alerts, streaming pairing of
a history log and incremental components, each resumable from its checkpoint."""
