"""Named analyses over a data directory. Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

Analyses connect the input tables to operators, jobs and streams using the default settings. Those that write
output use a new directory under ``spark.checkpoint.dir`` and return the data read back from it.
"""

# Default ticker for single-target analyses.
DEFAULT_TARGET = "ZQXV"
