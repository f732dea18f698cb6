"""Column expressions. Apart from the NumPy and Arrow helpers, they use Spark built-ins and run in the JVM."""
