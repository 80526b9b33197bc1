"""Column expressions shared by the operators: key normalisation, weighted measures and shares."""
