"""Column expressions for strings, numbers, timestamps and keys, using Spark built-ins."""
