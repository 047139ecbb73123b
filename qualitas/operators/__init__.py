"""DataFrame operators: profiling, quality scoring, repair, imputation and test-data planting."""
