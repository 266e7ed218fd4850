"""Column expressions shared by the operators: rounding, validation and display formatting."""
