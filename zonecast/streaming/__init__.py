"""Structured Streaming jobs that incrementally update stored tables.

Late data is never dropped, so no stream uses a watermark. Each job checkpoints to its output
directory and can be stopped and restarted at any time.
"""
