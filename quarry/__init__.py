"""quarry: raw delivered line files turned into typed tables, rankings, series, text
statistics and friendship-graph results, all as lazily planned Spark DataFrame jobs.

Subpackages:

* ``functions`` - column expressions shared by the parsers and operators.
* ``sources``   - readers for line tables and text files, the per-format parsers with
  their quarantine reasons, text writers and stored (versioned) tables.
* ``operators`` - DataFrame-in, DataFrame-out building blocks: ordering and top-k,
  trailing means, bigram statistics, graph joins, trade aggregates.
* ``plans``     - the named queries, each a function of ``(spark, tables_dir)``, plus
  command-line jobs that read input locations and write output locations.
* ``streaming`` - Structured Streaming versions of the ingest and aggregation jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
