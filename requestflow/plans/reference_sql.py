"""DuckDB statements that state what queries return, by query name, for tests.

Each statement is written against the input tables registered as views under their
own names. Queries whose results cannot be stated in SQL (the streaming ingest, the
open-ended analytics, the sampled key list) have no entry; their tests compare against
brute-force versions instead.
"""

from __future__ import annotations

from requestflow.plans import (
    all_sources,
    checks_by_week,
    dated_runs,
    ingest_jobs,
    load_jobs,
    marts_by_load,
    published_reports,
    report_jobs,
    request_history,
    withdrawn_batches,
)

MODULES = (ingest_jobs, report_jobs, load_jobs, dated_runs, all_sources, published_reports, marts_by_load, checks_by_week, request_history, withdrawn_batches)


def reference_sql() -> dict[str, str]:
    """``{query name: DuckDB SQL}`` gathered from the ``<NAME>_SQL`` constants beside each query."""
    out = {}
    for module in MODULES:
        for attr, value in vars(module).items():
            if attr.endswith("_SQL") and not attr.startswith("_") and isinstance(value, str):
                name = attr[: -len("_SQL")].lower()
                if callable(getattr(module, name, None)):
                    out[name] = value
    return out
