"""Column expressions shared by all plans, using only built-in Spark functions."""
