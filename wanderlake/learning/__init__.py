"""Models trained on the store. Spark aggregates the data; only fixed-size stats are collected."""
