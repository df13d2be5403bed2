"""Structured Streaming jobs over incoming purchase lines.

Each job keeps its checkpoint and tables in its own directory and processes lines exactly once: after a stop or
crash at any point, restarting on the same directory neither loses nor duplicates a line. No job uses a watermark
to drop late data, so results do not depend on how files are grouped into micro-batches.
"""
