"""DataFrame -> DataFrame quality operators: checks, profiling, scoring,
validation, cleaning, comparison and defect injection."""
