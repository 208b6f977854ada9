"""Persisted tables that are updated incrementally in batches.

Each table converges to the result of a full rebuild, regardless of batch boundaries, arrival order or replays.
To recover from a failure, reapply the interrupted batch.
"""
