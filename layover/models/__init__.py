"""Delay models, fitted with Spark aggregations over all reports and scored with joins."""
