"""strata: a Spark-native engine for versioned curriculum warehouses.

Repeated snapshots of nested JSON (plans, disciplines, structural units) are
kept as append-only history, flattened into dimensions and bridge tables, and
reported on as compliance ratios, completeness audits and cumulative trends.

Layout:
  functions/  column-level helpers (JSON parsing, labels, predicates)
  operators/  generic DataFrame -> DataFrame building blocks
  sources/    readers of staged tables and landed feeds, table writers
  plans/      the curriculum warehouse composed from the operators
  streaming/  Structured Streaming change capture and live trends
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
