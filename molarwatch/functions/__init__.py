"""Column-expression helpers shared by the operators: rounding, dates, text and policy lookups."""
