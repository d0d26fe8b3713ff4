"""General-purpose DataFrame operators and transformations for the collections report."""
