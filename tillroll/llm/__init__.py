"""Operators that turn a crawl of text documents into language-model training data.

Each operator takes DataFrames and returns a DataFrame.  Python runs inside
Spark tasks on Arrow batches (numpy on whole columns, never row by row over
Spark rows); Spark partitions, shuffles and joins the work.  `queries` holds
the `(spark, root)` entry points.
"""
