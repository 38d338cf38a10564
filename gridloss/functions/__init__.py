"""Column expressions shared by the operators: calendar fields, full rolling windows, rules."""
