"""Calendar dimensions, time zone conversion, keyed loads and load logging for a Spark warehouse."""

__version__ = "0.1.0"
