"""Composed plans: the model graph, the full build, and runnable jobs."""
