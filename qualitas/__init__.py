"""qualitas: a PySpark data-quality engine.

Profile a table, score it on completeness, validity, uniqueness and
consistency, list the rows at fault, repair it and compare the scores
before and after.  Every operator is a function from DataFrames to lazy
DataFrames built from Spark's own expressions.
"""
