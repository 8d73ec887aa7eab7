"""Model training with MLlib where available, and with Spark aggregations otherwise."""
