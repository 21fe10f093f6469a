"""Structured Streaming jobs over the order and change feeds.

Each feed must be ordered by `received_at` across micro-batches; rows within a batch may be in any
order. Under this assumption, results are independent of batch boundaries and job restarts.
"""
