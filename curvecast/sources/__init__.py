"""Input readers. All schemas are declared explicitly rather than inferred."""
