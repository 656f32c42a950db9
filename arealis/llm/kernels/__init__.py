"""NumPy kernels that tasks run on a single bounded batch. Spark handles partitioning and shuffling."""
