"""Tables and reports by topic. Each public report takes a SparkSession and a data directory."""
