"""Column expressions shared by the plans. All are built-in Spark SQL
functions, so they stay inside whole-stage code generation."""
