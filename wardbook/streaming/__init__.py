"""Structured Streaming jobs for incoming extract files and the message feed.

Results are independent of message order, micro-batch boundaries, duplicate deliveries and restarts.
Late data is always accepted, so no job sets a watermark.
"""
