"""Restartable Structured Streaming versions of the export, capture, refresh and processing jobs.

Each ``start_*`` function takes a streaming DataFrame and output folders and
returns the running ``StreamingQuery``; the checkpoint folder makes a restart
resume exactly where the last committed micro-batch ended.
"""
