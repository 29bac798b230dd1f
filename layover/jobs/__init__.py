"""Batch jobs that load and maintain the lake and the warehouse.

Each module provides the job itself, which takes its paths as arguments, and a function that takes
a session and a data directory, runs the job in a new scratch directory and reports on the
output. The latter is a dry run: it shows what a load would do without modifying real tables.
"""
