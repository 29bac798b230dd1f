"""DataFrame builders for the five warehouse tables and the code lookup."""
