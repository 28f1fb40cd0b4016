"""Approximate aggregates, mining and models against exact or held-out answers."""

from __future__ import annotations

import re

import pandas as pd

import oracle
from basketry import jobs
from basketry.sources.tables import read_tables
from basketry.plans import approx


def test_approx_distinct_counts_within_bounds(spark, sf001):
    con = oracle.duck(sf001)
    exact_daily = dict(
        con.execute(
            "SELECT order_date, count(DISTINCT customer_id) FROM shop_orders "
            "WHERE order_date IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    for row in jobs.approx_daily_active_buyers(spark, sf001).collect():
        truth = exact_daily[row.order_date]
        assert (row.buyers == truth) if truth < 100 else abs(row.buyers - truth) <= 0.05 * truth
    exact_category = dict(
        con.execute(
            "WITH p AS (SELECT product_id, min(category) AS c FROM products GROUP BY 1) "
            "SELECT p.c, count(DISTINCT o.customer_id) FROM order_items l "
            "JOIN shop_orders o USING (order_id) JOIN p USING (product_id) GROUP BY 1"
        ).fetchall()
    )
    got = {r.category: r.buyers for r in jobs.approx_distinct_buyers_per_category(spark, sf001).collect()}
    assert set(got) == set(exact_category)
    assert all(abs(got[c] - exact_category[c]) <= 0.05 * exact_category[c] for c in got)


def test_quantiles_are_values_of_the_right_rank(spark, sf001):
    con = oracle.duck(sf001)
    values = con.execute(
        "WITH l AS (SELECT DISTINCT * FROM order_items WHERE subtotal IS NOT NULL), "
        "v AS (SELECT order_id, sum(subtotal)::DOUBLE AS v FROM l GROUP BY 1) "
        "SELECT o.payment_method, v.v FROM v JOIN shop_orders o USING (order_id)"
    ).fetchall()
    groups = {}
    for method, value in values:
        groups.setdefault(method, []).append(value)
    for row in jobs.approx_order_value_quantiles(spark, sf001).collect():
        ordered = sorted(groups[row.payment_method])
        assert row.orders == len(ordered)
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
            assert ranks and min(abs(r - q * len(ordered)) for r in ranks) <= 0.01 * len(ordered) + 1


def test_hot_products_are_exact(spark, sf001):
    con = oracle.duck(sf001)
    expected = set(
        con.execute(
            "WITH l AS (SELECT DISTINCT * FROM order_items WHERE product_id IS NOT NULL) "
            "SELECT product_id, count(*) FROM l GROUP BY 1 "
            "HAVING count(*) >= 0.01 * (SELECT count(*) FROM l)"
        ).fetchall()
    )
    assert {tuple(r) for r in approx.approx_hot_products(read_tables(spark, sf001)).collect()} == expected


def test_stratified_sample_sizes_and_stability(spark, sf001):
    first = jobs.stratified_review_sample(spark, sf001).collect()
    again = jobs.stratified_review_sample(spark, sf001).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    reviews = pd.read_parquet(f"{sf001}/reviews.parquet").drop_duplicates("review_id")
    for rating in range(1, 6):
        available = (reviews.rating == rating).sum()
        picked = [r for r in first if r.rating == rating]
        assert len(picked) == min(100, available) == len({r.review_id for r in picked})
    assert all(1 <= r.rating <= 5 for r in first)


def _word_sets(folder):
    reviews = pd.read_parquet(f"{folder}/reviews.parquet").drop_duplicates("review_id")
    sets = {}
    for rid, text in zip(reviews.review_id, reviews.review_text):
        if isinstance(text, str):
            words = {w for w in re.split(r"[\W_]+", text.lower()) if w}
            if len(words) >= 5:
                sets[rid] = words
    return sets


def test_near_duplicates_have_full_precision_and_high_recall(spark, odd):
    sets = _word_sets(odd)
    ids = sorted(sets)
    truth = set()
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            inter = len(sets[a] & sets[b])
            if inter / (len(sets[a]) + len(sets[b]) - inter) >= 0.8:
                truth.add((a, b))
    got = jobs.review_near_duplicates(spark, odd).collect()
    pairs = {(r.review_id_a, r.review_id_b) for r in got}
    assert all(r.similarity >= 0.8 for r in got) and pairs <= truth
    assert len(pairs) >= 0.9 * len(truth)


def test_rating_prediction_meets_held_out_accuracy(spark, sf001):
    reviews = pd.read_parquet(f"{sf001}/reviews.parquet").drop_duplicates("review_id")
    truth = dict(zip(reviews.review_id, reviews.rating))
    predicted = {r.review_id: r.predicted_rating for r in jobs.rating_prediction_from_text(spark, sf001).collect()}
    assert predicted and all(rid % 5 == 0 for rid in predicted)
    exact = sum(predicted[r] == truth[r] for r in predicted) / len(predicted)
    close = sum(abs(predicted[r] - truth[r]) <= 1 for r in predicted) / len(predicted)
    assert exact >= 0.55 and close >= 0.85


def test_identity_clusters_match_union_find(spark, odd):
    customers = pd.read_parquet(f"{odd}/customers.parquet")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for cid, email, phone in zip(customers.customer_id, customers.email, customers.phone):
        keys = []
        if isinstance(email, str) and email.strip().lower():
            keys.append("e:" + email.strip().lower())
        digits = re.sub(r"[^0-9]", "", phone) if isinstance(phone, str) else ""
        if len(digits) >= 10:
            keys.append("p:" + digits[-10:])
        for key in keys:
            if key in owner:
                a, b = find(owner[key]), find(cid)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[key] = cid
                find(cid)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), set()).add(node)
    expected = {(n, min(g), len(g)) for g in groups.values() if len(g) >= 2 for n in g}
    assert {tuple(r) for r in jobs.customer_identity_clusters(spark, odd).collect()} == expected


def test_segments_and_recommendations_are_well_formed(spark, sf001):
    segments = jobs.customer_segments_kmeans(spark, sf001)
    rows = segments.collect()
    assert len({r.customer_id for r in rows}) == len(rows) > 0
    assert {r.segment for r in rows} <= {0, 1, 2, 3}
    recs = jobs.product_recommendations(spark, sf001).collect()
    per_customer = {}
    for r in recs:
        per_customer.setdefault(r.customer_id, []).append(r)
    assert per_customer and all(len(v) <= 10 for v in per_customer.values())
    assert all(sorted(x.recommendation_rank for x in v) == list(range(1, len(v) + 1)) for v in per_customer.values())


def test_customer_features_are_computed_once(spark, sf001):
    plan = jobs.customer_segments_kmeans(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
