"""Security-log analytics on Spark: cleaning, profiling, behaviour features and attack detection."""

__version__ = "0.2.0"
