"""Streaming jobs over stock lines arriving as new Parquet files.

Each job records its progress in a checkpoint folder and applies every micro-batch with an
idempotent write, so stopping and restarting at any point neither loses nor doubles lines.
"""
