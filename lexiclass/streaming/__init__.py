"""Structured Streaming jobs that keep tables current as rows arrive.

Each job reads a file stream, and a ``foreachBatch`` step appends the batch to a
table and writes new versions of the keys it changed. A replayed batch overwrites
what it wrote before; with the stream's checkpoint, a restart counts every row once.
"""
