"""Column-level helpers used by the models and reports."""
