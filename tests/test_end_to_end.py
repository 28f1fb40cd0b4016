"""Generate, write CSV extracts, read them back, load with validation, report."""

from __future__ import annotations

from basketry.plans import generate, loading, reports
from basketry.sources.schemas import RAW_NAME
from basketry.sources.tables import Tables
from basketry.sources.warehouse import SnapshotStore


def test_generated_data_loads_cleanly_and_reports(spark, scratch):
    dataset = generate.generate_dataset(
        spark, customers=60, products=25, orders=150, order_items=400, reviews=90, seed=5
    )
    generate.write_dataset_csv(dataset, f"{scratch}/extracts")
    extracts = loading.csv_read_dataset(spark, f"{scratch}/extracts")
    originals = generate.table_checksums(dataset).collect()
    back = generate.table_checksums({name: extracts[RAW_NAME[name]] for name in dataset}).collect()
    assert sorted(map(tuple, back)) == sorted(map(tuple, originals))

    result = loading.validated_load(spark, Tables(spark, frames=extracts), f"{scratch}/warehouse")
    assert result.published
    assert result.audit.where("violations > 0").count() == 0

    store = SnapshotStore(spark, f"{scratch}/warehouse")
    loaded = Tables(spark, frames={RAW_NAME[name]: store.read(name) for name in RAW_NAME})
    top = reports.top_customers_by_revenue(loaded).collect()
    assert 0 < len(top) <= 20
    revenues = [r.total_revenue for r in top]
    assert revenues == sorted(revenues, reverse=True)
    categories = reports.category_sales_summary(loaded).collect()
    assert {r.category for r in categories} <= set(generate.CATEGORIES)
