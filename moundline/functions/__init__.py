"""Column expressions that use Spark's built-in functions so they run inside the JVM."""
