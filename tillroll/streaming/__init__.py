"""Structured Streaming jobs over transaction lines read in load order.

Every job reads the line files as a stream, processes each micro-batch with
Spark, and writes the batch's output under ``batch_id=<n>``.  A replayed
batch overwrites its own folder, and the stream's checkpoint records which
files were read, so a restart after a stop neither loses nor repeats lines.
"""
