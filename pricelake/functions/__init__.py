"""Column expressions shared by the operators: quality rules, periods, labels."""
