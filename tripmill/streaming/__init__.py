"""Structured Streaming jobs over Parquet file sources. All resume from checkpoints on restart."""
