"""Column expressions that implement the model's formulas with Spark's built-in functions."""
