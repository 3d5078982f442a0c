"""Data sources and sinks. All schemas are declared explicitly rather than inferred."""
