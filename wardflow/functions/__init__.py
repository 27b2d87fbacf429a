"""Column expressions and rule constants shared by the operators."""
