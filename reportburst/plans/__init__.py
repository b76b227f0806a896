"""Whole jobs over a table namespace: each function takes ``(spark, namespace)`` and returns a
DataFrame, reading the tables it needs with their declared schemas."""
