"""A Spark warehouse that compares short-term rentals with long-term housing series."""

__version__ = "0.1.0"
