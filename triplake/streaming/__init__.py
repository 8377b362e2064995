"""Structured Streaming jobs.

Monthly data can be backfilled years later, so these jobs never set a watermark or drop late rows. Each
job stores its checkpoint and results in its own folder and can be stopped and restarted at any point.
"""
