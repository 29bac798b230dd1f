"""Dashboard metrics: hotspots, root causes, trends and scorecards."""
