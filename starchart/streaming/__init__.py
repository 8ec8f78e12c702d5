"""Structured Streaming jobs that process feed lines incrementally.

Each job takes a streaming DataFrame with the columns of ``schema.LANDED_LINES``, read from a
landing folder or any other source of numbered lines, such as a message queue.
"""
