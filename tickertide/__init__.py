"""PySpark pipelines for forum stock mentions and news sentiment."""

__version__ = "0.1.0"
