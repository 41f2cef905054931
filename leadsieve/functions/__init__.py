"""Column logic written as Spark SQL expression strings, so it runs entirely in the JVM, and helpers to apply it."""
