"""NumPy kernels for the few steps that Spark SQL cannot express.

Each operates on a bounded chunk that Spark has already partitioned: a batch of series, a matrix
tile or a subset of a graph's edges.
"""
