"""A card-transaction warehouse with fraud screening, built on PySpark."""

__version__ = "0.1.0"
