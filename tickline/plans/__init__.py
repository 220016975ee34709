"""Ready-to-run jobs: each takes a SparkSession and the folder holding the tables,
reads what it needs and returns the result DataFrame without running it."""
