"""Turn large collections of labelled images into compact feature tables with Spark."""

__version__ = "0.1.0"
