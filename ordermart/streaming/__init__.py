"""Structured Streaming jobs that keep stored tables up to date.

Every job produces the same result regardless of batching, arrival order or restarts. None sets a
watermark, because reviews and corrections can arrive months late and must still be processed.
"""
