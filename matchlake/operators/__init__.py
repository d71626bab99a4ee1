"""DataFrame-to-DataFrame transformations, independent of input and output locations.

Most are lazy. Those that rank, iterate or detect skewed keys trigger Spark jobs when called, and materialise
intermediate results in the shared scratch directory.
"""
