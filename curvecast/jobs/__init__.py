"""End-to-end batch jobs. Each takes DataFrames and an output directory, and can be rerun or restarted safely."""
