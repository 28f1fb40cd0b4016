"""Each job that has DuckDB SQL stating its result matches it, on the regular
and on the odd (nulls, repeats, shared keys) data folders."""

from __future__ import annotations

import pytest

import oracle
from basketry import jobs
from basketry.plans import analytics, customer_merge, events, integrity, loading, primitives, quality, reports, signals
from basketry.streaming import jobs as streaming

SQL_MODULES = [reports, integrity, quality, analytics, events, loading, streaming, primitives, signals, customer_merge]

ORDERED = set(reports.REPORTS) | {"product_copurchase_pairs", "sort_multi_key", "top_k"}

WRITING_JOBS = {
    "full_refresh_load",
    "dedupe_exact_rows",
    "csv_round_trip",
    "export_report",
    "rollup_order_totals",
    "order_lines_enriched",
    "customer_360",
    "customer_merge",
    "order_status_upsert",
    "csv_write_table",
    "streaming_dedupe_updates",
    "streaming_latest_order_status",
    "streaming_status_counts_hourly",
    "streaming_customer_revenue",
    "streaming_category_revenue_daily",
}


def _sql_names():
    names = []
    for module in SQL_MODULES:
        for attr in dir(module):
            if attr.endswith("_SQL") and attr.isupper():
                name = attr[: -len("_SQL")].lower()
                if hasattr(jobs, name):
                    names.append(name)
    return sorted(set(names))


@pytest.fixture(scope="module")
def duck_conns(sf001, odd):
    return {"sf0.01": (sf001, oracle.duck(sf001)), "odd": (odd, oracle.duck(odd))}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", _sql_names())
def test_job_matches_sql(spark, duck_conns, scratch, name, folder_name):
    folder, con = duck_conns[folder_name]
    sql = next(getattr(m, f"{name.upper()}_SQL") for m in SQL_MODULES if hasattr(m, f"{name.upper()}_SQL"))
    job = getattr(jobs, name)
    result = job(spark, folder, warehouse=scratch) if name in WRITING_JOBS else job(spark, folder)
    ok, message = oracle.compare(result, con, sql, ordered=name in ORDERED)
    assert ok, message
