"""Data quality checks and profiling for the sources, the vocabulary and the results."""
