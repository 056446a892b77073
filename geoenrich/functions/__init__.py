"""Column expressions shared by the operators: values, geography and reply parsing."""
