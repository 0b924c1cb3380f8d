"""Streaming jobs that incrementally update tables as feed data arrives.

Feeds are revised weeks after the fact, so no job sets a watermark or drops late data. Each table
converges to the batch plan's result for the same input, regardless of arrival order.
"""
