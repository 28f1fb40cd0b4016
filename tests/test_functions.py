"""Column helpers on rows built here, odd values included."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from basketry.functions.draws import uniform_date, uniform_index, uniform_int, uniform_price
from basketry.functions.money import half_up_ratio, money
from basketry.functions.text import (
    canonical_category,
    canonical_status,
    full_name,
    normalized_email,
    phone_key,
    word_set,
    words,
)


def test_half_up_ratio_rounds_exact_halves_away_from_zero(spark):
    rows = [
        (Decimal("11407.46"), 4, 2851.87),
        (Decimal("10410.02"), 4, 2602.51),
        (Decimal("-10410.02"), 4, -2602.51),
        (Decimal("0.05"), 2, 0.03),
        (Decimal("10.00"), 3, 3.33),
        (Decimal("20.00"), 3, 6.67),
        (Decimal("1.00"), 0, None),
        (None, 5, None),
    ]
    df = spark.createDataFrame(rows, "num decimal(28,2), den long, expected double")
    got = df.select(half_up_ratio("num", "den").alias("got"), "expected").collect()
    assert [r.got for r in got] == [r.expected for r in got]


def test_half_up_ratio_of_integer_sums(spark):
    df = spark.createDataFrame([(17, 8), (107, 40), (1, 3), (0, 7)], "s long, n long")
    got = [r[0] for r in df.select(half_up_ratio("s", "n")).collect()]
    assert got == [2.13, 2.68, 0.33, 0.0]


def test_money_rounds_half_up(spark):
    df = spark.createDataFrame([(Decimal("2.345"),), (Decimal("-2.345"),)], "m decimal(18,3)")
    assert [r[0] for r in df.select(money("m")).collect()] == [2.35, -2.35]


def test_text_helpers(spark):
    rows = [
        ("Ana", "Lee", "  Ana.Lee@Example.COM ", "Books", " pending ", "+1 (555) 010-2030"),
        ("Ana", None, "", " home  &   GARDEN ", "CANCELLED", "555-0102"),
        (None, "Lee", None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "f string, l string, e string, c string, s string, p string")
    got = df.select(
        full_name("f", "l"),
        normalized_email("e"),
        canonical_category("c"),
        canonical_status("s"),
        phone_key("p"),
    ).collect()
    assert tuple(got[0]) == ("Ana Lee", "ana.lee@example.com", "Books", "Pending", "5550102030")
    assert tuple(got[1]) == (None, None, "Home & Garden", "Cancelled", None)
    assert tuple(got[2]) == (None, None, None, None, None)


def test_words_keep_accents_and_split_on_everything_else(spark):
    # Made-up review text for the test.
    df = spark.createDataFrame([("Très BON!! produit—bon 😀 x2, naïve_test",)], "t string")
    row = df.select(words("t").alias("w"), word_set("t").alias("s")).first()
    assert row.w == ["très", "bon", "produit", "bon", "x2", "naïve", "test"]
    assert row.s == sorted(set(row.w))


def test_draws_do_not_depend_on_partitioning(spark):
    def draws(partitions):
        frame = spark.range(0, 2000, numPartitions=partitions)
        return sorted(
            tuple(r)
            for r in frame.select(
                "id",
                uniform_int(7, "a", "id", 1, 5),
                uniform_index(7, "b", "id", 13),
                uniform_price(7, "c", "id", "5.00", "500.00"),
                uniform_date(7, "d", "id", F.lit("2023-01-01").cast("date"), F.lit("2023-01-31").cast("date")),
            ).collect()
        )

    one, many = draws(1), draws(13)
    assert one == many
    assert {r[1] for r in one} == {1, 2, 3, 4, 5}
    assert all(Decimal("5.00") <= r[3] <= Decimal("500.00") for r in one)


def test_half_up_ratio_matches_decimal_arithmetic_on_many_cases(spark):
    import random
    from decimal import ROUND_HALF_UP

    rng = random.Random(17)
    cases = []
    for _ in range(2000):
        cents = rng.randint(-10**12, 10**12)
        count = rng.choice([1, 2, 3, 4, 7, 8, 40, 400, rng.randint(1, 10**7)])
        if rng.random() < 0.2:
            count = 8
            cents = (cents // 8) * 8 + rng.choice([1, 3, 5, 7])  # exact half-cent quotients
        cases.append((Decimal(cents).scaleb(-2), count))
    df = spark.createDataFrame(cases, "num decimal(28,2), den long")
    got = [r[0] for r in df.select(half_up_ratio("num", "den")).collect()]
    expected = [float((num / den).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for num, den in cases]
    assert got == expected
