"""panelforge: equity factor panels computed with Spark DataFrames."""

__version__ = "0.1.0"
