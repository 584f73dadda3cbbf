"""Shared column expressions. All use built-in Spark SQL functions, so they run entirely in the JVM."""
