"""Route and vehicle reliability metrics."""
