"""Structured Streaming jobs over a landing folder that receives one Parquet file per delivery."""
