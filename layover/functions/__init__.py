"""Scalar column expressions. All use built-in Spark functions and never raise."""
