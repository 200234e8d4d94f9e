"""Structured Streaming jobs.

Data may arrive arbitrarily late and keys must never be evicted, so no job uses a watermark. Spark
replays an interrupted micro-batch with the same batch id (stored as `delivery`), and every write
overwrites that id's previous output, so each result is stored exactly once.
"""
