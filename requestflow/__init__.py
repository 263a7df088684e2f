"""Spark jobs for ingesting, loading, modelling and checking city service requests.

The package is organised by role:

* ``functions``  - column expressions (lenient parsing, partition periods).
* ``sources``    - readers and writers (Parquet tables, landed JSON pages, the
  request API, JSON record hand-off, column profiles).
* ``operators``  - DataFrame -> DataFrame building blocks (cleaning, first-wins
  deduplication, insert-ignore loading, partitioning, layout, migration,
  data-quality checks, approximate and analytic reports).
* ``plans``      - the models (staging view, marts, reports), the incremental
  time dimension and the end-to-end jobs (daily load, first load, backfill).
* ``streaming``  - Structured Streaming ingest of landed pages.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
