"""Statistical operators: DataFrame in, DataFrame out, lazy, optionally per group."""
