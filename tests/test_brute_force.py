"""Jobs without SQL oracles, checked against plain pandas on the same tables."""

from __future__ import annotations

import re
from decimal import Decimal

import pandas as pd
import pytest

from basketry import jobs

WORD_SPLIT = re.compile(r"[\W_]+")
CATEGORIES = ["Electronics", "Clothing", "Home & Garden", "Sports", "Books"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_review_word_counts(spark, request, which):
    folder = request.getfixturevalue(which)
    reviews = pd.read_parquet(f"{folder}/reviews.parquet").drop_duplicates("review_id")
    expected = {}
    for rating, text in zip(reviews.rating, reviews.review_text):
        if not isinstance(text, str):
            continue
        key_rating = None if pd.isna(rating) else int(rating)
        counts = {}
        for word in WORD_SPLIT.split(text.lower()):
            if word:
                counts[word] = counts.get(word, 0) + 1
        for word, n in counts.items():
            occurrences, docs = expected.get((key_rating, word), (0, 0))
            expected[(key_rating, word)] = (occurrences + n, docs + 1)
    got = {(r.rating, r.word): (r.occurrences, r.reviews) for r in jobs.review_word_counts(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_column_profile(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in jobs.column_profile(spark, folder).collect()}
    for table in ["customers", "products", "shop_orders", "order_items", "reviews", "order_updates"]:
        frame = pd.read_parquet(f"{folder}/{table}.parquet")
        for column in frame.columns:
            values = frame[column]
            present = values.dropna()
            if values.dtype == object and present.map(lambda v: isinstance(v, str)).all():
                blank = int(present.map(lambda v: v.strip() == "").sum())
            else:
                blank = 0
            expected = (len(frame), int(values.isna().sum()), int(present.nunique()), blank)
            assert got[(table, column)] == expected, (table, column)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_category_normalization(spark, request, which):
    folder = request.getfixturevalue(which)
    products = pd.read_parquet(f"{folder}/products.parquet")
    canonical = {c.lower(): c for c in CATEGORIES}
    expected = {}
    for raw, group in products.groupby("category", dropna=False):
        key = None if pd.isna(raw) else raw
        name = None if key is None else canonical.get(" ".join(key.split()).lower())
        expected[key] = (name, group.product_id.nunique())
    got = {r.raw_category: (r.canonical_category, r.products) for r in jobs.category_normalization(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_daily_revenue_running_total(spark, request, which):
    folder = request.getfixturevalue(which)
    lines = pd.read_parquet(f"{folder}/order_items.parquet").drop_duplicates("order_item_id")
    orders = pd.read_parquet(f"{folder}/shop_orders.parquet")
    joined = lines.merge(orders[["order_id", "order_date"]], on="order_id").dropna(subset=["order_date"])
    daily = {}
    for day, subtotal in zip(joined.order_date, joined.subtotal):
        daily[day] = daily.get(day, Decimal(0)) + (subtotal if subtotal is not None and not pd.isna(subtotal) else Decimal(0))
    got = {r.order_date: r for r in jobs.daily_revenue_running_total(spark, folder).collect()}
    assert set(got) == set(daily)
    running = Decimal(0)
    for day in sorted(daily):
        running += daily[day]
        trailing = sum((v for d, v in daily.items() if 0 <= (day - d).days <= 6), Decimal(0))
        row = got[day]
        assert row.revenue == pytest.approx(float(daily[day]))
        assert row.running_revenue == pytest.approx(float(running))
        assert row.trailing_7d_avg == pytest.approx(float(trailing) / 7)
