"""Streaming jobs. Each consumes streaming DataFrames and saves outputs and checkpoints to a folder.

Files are streamed in place and may arrive out of order. Because late data is never dropped, state
is kept in tables partitioned by day, and each micro-batch reads and writes only the affected days.
"""
