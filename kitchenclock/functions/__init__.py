"""Column expressions. All are row-level, run in the JVM and do not trigger Spark jobs."""
