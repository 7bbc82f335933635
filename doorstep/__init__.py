"""Property-listing analytics on Spark: from crawled pages to clean tables and a price model."""

__version__ = "0.1.0"
