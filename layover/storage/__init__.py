"""Parquet storage that tolerates reruns, restarts and executor loss."""
