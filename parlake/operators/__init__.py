"""Reusable DataFrame operators: reshaping, safe table writes, incremental loads and graph walks."""
