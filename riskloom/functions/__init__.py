"""Row-level expression builders that take and return Spark SQL strings."""
