"""Structured Streaming jobs: order files and changed orders arriving continuously.

Every job reads files with the streaming file source (whose offset log records which files
each micro-batch took) and writes with ``foreachBatch``.  Each batch commits its rows
atomically under its batch id, or replaces a table through a catalog switch, so a batch
replayed after a stop writes exactly what it wrote before: no file is loaded twice and
none is lost, whichever point the stop came at.
"""
