"""Small NumPy routines that run inside Spark tasks, each on one bounded batch of rows."""
