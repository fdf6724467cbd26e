"""Column-level rules: text normalisation, number and date parsing, metrics."""
