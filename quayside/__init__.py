"""Shipment analytics on Spark: ingestion, cleaning, delivery reports and late-delivery models."""

__version__ = "0.1.0"
