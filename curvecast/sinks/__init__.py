"""Output writers. Interrupted or repeated runs never leave partial results, and writers never delete files."""
