"""Turn database change logs and event feeds into queryable tables with Apache Spark."""

__version__ = "0.1.0"
