"""parlake: Spark jobs that turn parliamentary open-data deliveries into flat, incrementally kept tables.

Layout:

- ``sources``   reading landed tables, archives and CSV text; picking the current landing of each file.
- ``functions`` column-level helpers: checked JSON parsing, node kinds, path decoding.
- ``operators`` reusable DataFrame operators: reshaping nested nodes, incremental writes, graph walks.
- ``plans``     the models and reports, each a function of ``(spark, tables_dir, ...)``.
- ``streaming`` Structured Streaming versions of the loads.
"""

__version__ = "0.1.0"
