"""Composite jobs: the staged quality pipeline and the jobs over the school-results tables."""
