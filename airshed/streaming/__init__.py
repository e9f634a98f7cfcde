"""Structured Streaming jobs over landing folders.

Each job takes streaming DataFrames and returns a ``DataStreamWriter``; the caller sets the
checkpoint location and the trigger. Readings can arrive months late, so no job sets a watermark,
and results are independent of arrival order and micro-batch boundaries. A checkpoint is tied to its
job's output tables: to reprocess from scratch, use new folders for both.
"""
