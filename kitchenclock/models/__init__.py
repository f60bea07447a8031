"""Models trained on the feeds, built with Spark DataFrames and MLlib."""
