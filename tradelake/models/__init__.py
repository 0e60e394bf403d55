"""Models fitted on the silver layer with Spark aggregations. All are deterministic and use no randomness."""
