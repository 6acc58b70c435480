"""Read input tables and publish results on any file system accessible to Spark."""
