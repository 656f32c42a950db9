"""NumPy kernels that run inside Spark tasks, each on one Arrow batch or one block of bounded size.

Points are represented as complex numbers, ``x + yj``. The joins and groupings in ``arealis.operators`` determine
which rows are co-located in a task.
"""
