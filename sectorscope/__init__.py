"""Company revenue by economic activity, from register and tax downloads to a star schema on Spark."""

__version__ = "0.1.0"
