"""Column expressions. All use Spark built-in functions and propagate nulls."""
