"""Customer-churn analytics on Apache Spark, from raw usage logs to retention lists."""

__version__ = "0.1.0"
