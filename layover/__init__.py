"""Transit delay reports on Spark: from published workbooks to warehouse tables and analyses."""

__version__ = "0.1.0"
