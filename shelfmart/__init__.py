"""A bookshop's sales data mart on Spark: data quality, dimensional loads, cubes and streams."""

__version__ = "0.1.0"
