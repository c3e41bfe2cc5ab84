"""Model transformations: each is a pure DataFrame -> DataFrame function."""
