"""Analytics for a ticket resale marketplace, as Spark batch and streaming jobs."""

__version__ = "0.1.0"
