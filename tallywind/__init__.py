"""Revenue, product and fleet-reliability analytics for a subscription business, on Spark."""

__version__ = "0.1.0"
