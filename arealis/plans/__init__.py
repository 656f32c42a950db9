"""The jobs, by subject.

In each package, ``jobs`` holds the entry points. They take a session and the folder of input tables, and those that
save datasets also take an ``output_dir``. The other modules do the work on DataFrames, and the ``sql`` folder restates
results in plain SQL for the tests to compare with.
"""
