"""Structured Streaming jobs that incrementally update tables as releases arrive.

Reports can arrive months late and must still be counted, so no job sets a watermark. Aggregates
with low-cardinality keys (hours, routes) use Spark's state store. Where cardinality grows with the
reports (places and minutes), the stored tables act as the state, and each micro-batch reads only
the affected months.
"""
