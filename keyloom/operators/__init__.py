"""DataFrame operators composed from built-in Spark functions."""
