"""Column expressions shared by all jobs. All run natively in Spark's generated code."""
