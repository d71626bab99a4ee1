"""Named queries and jobs, each a function that takes a SparkSession and a data directory.

A plan only wires inputs to operators and returns a DataFrame, with exact decimals cast to doubles.
Plans that write output take an optional destination, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
