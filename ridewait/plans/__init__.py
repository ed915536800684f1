"""End-to-end compositions of operators, DataFrame in, DataFrame out."""
