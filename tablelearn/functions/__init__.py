"""Column-level helpers.  All are built from Spark SQL functions, so they stay
inside whole-stage code generation and never call Python per row."""
