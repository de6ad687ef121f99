"""Structured Streaming forms of the lake load, the latest-version upsert and the contract split.

All of them use ``foreachBatch`` sinks whose writes are idempotent per batch (anti joins on the
file or key already written), so a batch replayed after a failure changes nothing. Progress is
kept in the checkpoint folder passed in; ``trigger(availableNow=True)`` processes everything
present and stops, which suits scheduled runs.
"""
