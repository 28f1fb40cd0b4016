"""Models: star rating from review text, customer segments, recommendations.

All three train with Spark ML on DataFrames, so fitting and scoring run
on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.text import WORD_SEPARATOR, strip_outer_space
from basketry.operators.dense_index import dense_index
from basketry.operators.keys import distinct_lines, distinct_reviews
from basketry.plans.analytics import customer_rfm
from basketry.session import run_folder, shared_dir

Tables = Mapping[str, DataFrame]

PRODUCT_BLOCKS = 3  # a customer's factors travel to every block with a product of theirs, in each iteration
SHORT_LIST = 1000  # best products of a segment that are held together; Spark cuts rankings this short before a shuffle


# Star rating from review text -------------------------------------------------------


def labelled_reviews(reviews: DataFrame) -> DataFrame:
    """Distinct reviews rated 1..5 with non-empty text, text trimmed."""
    text = strip_outer_space("review_text")
    return (
        distinct_reviews(
            reviews.where(F.col("rating").between(1, 5)), ["review_id", "rating", "review_text"]
        )
        .select("review_id", "rating", text.alias("text"))
        .where(F.col("text").isNotNull() & (F.col("text") != ""))
    )


def rating_model(features: int = 1 << 16) -> Pipeline:
    """Lower-cased words, hashed TF-IDF, multinomial logistic regression."""
    tokens = RegexTokenizer(inputCol="text", outputCol="words", pattern=WORD_SEPARATOR, toLowercase=True)
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=features)
    idf = IDF(inputCol="tf", outputCol="features")
    classifier = LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=30, regParam=0.01, family="multinomial"
    )
    return Pipeline(stages=[tokens, tf, idf, classifier])


def rating_prediction_from_text(tables: Tables, holdout_modulus: int = 5) -> DataFrame:
    """Train on reviews whose id is not a multiple of 5; predict the others."""
    labelled = labelled_reviews(tables["reviews"]).withColumn(
        "label", (F.col("rating") - 1).cast("double")
    )
    held_out = F.pmod(F.col("review_id"), F.lit(holdout_modulus)) == 0
    model = rating_model().fit(labelled.where(~held_out))
    scored = model.transform(labelled.where(held_out))
    return scored.select("review_id", (F.col("prediction") + 1).cast("int").alias("predicted_rating"))


# Customer segments --------------------------------------------------------------------


def customer_segments_kmeans(tables: Tables, k: int = 4, seed: int = 42) -> DataFrame:
    """Cluster buying customers by log recency, frequency and spend.

    Features are log-scaled (spend and frequency are heavy-tailed) and
    standardised before k-means, so no single measure dominates. They are
    stored once: fitting reads them many times, and keeps them in memory.
    """
    shared_dir(tables["shop_orders"].sparkSession)
    rfm = customer_rfm(tables).where(F.col("recency_days").isNotNull() & F.col("monetary").isNotNull())
    features = rfm.select(
        "*",
        F.log1p(F.col("recency_days").cast("double")).alias("r"),
        F.log1p(F.col("frequency").cast("double")).alias("f"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("m"),
    ).checkpoint()
    segmenter = Pipeline(
        stages=[
            VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
        ]
    )
    model = segmenter.fit(features)
    return model.transform(features).select(
        "customer_id",
        F.col("segment").cast("int").alias("segment"),
        "recency_days",
        "frequency",
        "monetary",
    )


# Recommendations -----------------------------------------------------------------------


def interactions(tables: Tables) -> DataFrame:
    """Implicit preference per (customer, product): lines bought plus review signal."""
    orders = tables["shop_orders"].select("order_id", "customer_id")
    bought = (
        distinct_lines(tables["order_items"].where(F.col("product_id").isNotNull()))
        .join(orders, "order_id")
        .groupBy("customer_id", "product_id")
        .agg(F.count(F.lit(1)).cast("double").alias("strength"))
    )
    reviewed = (
        distinct_reviews(tables["reviews"].where(F.col("rating").between(1, 5)))
        .groupBy("customer_id", "product_id")
        .agg(F.avg(F.col("rating") - 3).alias("strength"))
    )
    return (
        bought.unionByName(reviewed)
        .groupBy("customer_id", "product_id")
        .agg(F.sum("strength").alias("strength"))
        .where(F.col("strength") > 0)
    )


def _places(rankings: DataFrame) -> DataFrame:
    """(segment, place, item): products of each segment numbered from 1, best fit first.

    A segment's products are cut into ranges of fit, which are numbered apart.
    """
    by_range = rankings.withColumn("band", F.floor(F.col("fit") * -1000))
    band_sizes = by_range.groupBy("segment", "band").agg(F.count(F.lit(1)).alias("size"))
    earlier = Window.partitionBy("segment").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    starts = band_sizes.select("segment", "band", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("segment", "band").orderBy(F.desc("fit"), "item"))
    return by_range.join(starts, ["segment", "band"]).select("segment", (within + F.col("start")).alias("place"), "item")


def _stored(frame: DataFrame) -> DataFrame:
    """``frame`` as a table in the shared folder, so that it is computed once."""
    path = run_folder(frame.sparkSession, "recommendations")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _from_short_lists(buyers: DataFrame, rankings: DataFrame, item_factors: DataFrame, n: int) -> DataFrame:
    """(user, uf, item, vf): the first n products that each buyer lacks, from the top of their segment's ranking.

    The lists are the same few for all buyers, so each row finds its products without a shuffle.
    """
    place = F.row_number().over(Window.partitionBy("segment").orderBy(F.desc("fit"), "item"))
    top = _stored(rankings.withColumn("place", place).where(F.col("place") <= SHORT_LIST).select("segment", "place", "item"))
    lists = top.groupBy("segment").agg(F.array_sort(F.collect_list(F.struct("place", "item"))).alias("listed"))
    shown = item_factors.join(F.broadcast(top.select("item").distinct()), "item")
    missing = F.array_except(F.slice("listed.item", 1, F.size("owned") + n), F.col("owned"))
    return (
        buyers.join(F.broadcast(lists), "segment")
        .select("user", "uf", F.explode(F.slice(missing, 1, n)).alias("item"))
        .join(F.broadcast(shown), "item")
        .select("user", "uf", "item", "vf")
    )


def _from_whole_rankings(buyers: DataFrame, rankings: DataFrame, item_factors: DataFrame, n: int) -> DataFrame:
    """What :func:`_from_short_lists` returns, for buyers who may own all products of a short list."""
    wanted = buyers.select("user", "segment", F.explode(F.sequence(F.lit(1).cast("long"), F.size("owned") + F.lit(n).cast("long"))).alias("place"))
    return (
        wanted.join(_places(rankings), ["segment", "place"])
        .join(buyers.select("user", F.explode("owned").alias("item")), ["user", "item"], "left_anti")
        .withColumn("turn", F.row_number().over(Window.partitionBy("user").orderBy("place")))
        .where(F.col("turn") <= n)
        .join(item_factors, "item")
        .join(buyers.select("user", "uf"), "user")
        .select("user", "uf", "item", "vf")
    )


def product_recommendations(
    tables: Tables, n: int = 10, segments: int = 32, rank: int = 16, seed: int = 42
) -> DataFrame:
    """Top n products per buying customer, scored by implicit-feedback ALS.

    Customers with similar factors form segments, and each segment ranks all
    products by the factors of its centre. A customer who already has b
    products only needs the first n + b of them to find n new ones, so no
    product is left out and no customer is paired with all products. Those
    bought or reviewed already are skipped. The score is the customer's own.
    """
    prefs = _stored(interactions(tables))
    customers, _ = dense_index(prefs.select("customer_id").distinct(), "customer_id", "user")
    products, _ = dense_index(prefs.select("product_id").distinct(), "product_id", "item")
    customers, products = customers.withColumn("user", F.col("user").cast("int")), products.withColumn("item", F.col("item").cast("int"))
    ratings = _stored(prefs.join(customers, "customer_id").join(products, "product_id").select("user", "item", "strength"))
    als = ALS(
        userCol="user", itemCol="item", ratingCol="strength", implicitPrefs=True, rank=rank,
        maxIter=10, regParam=0.05, seed=seed, coldStartStrategy="drop", numItemBlocks=PRODUCT_BLOCKS,
    )
    model = als.fit(ratings)
    user_factors = model.userFactors.select(F.col("id").alias("user"), F.col("features").alias("uf"))
    item_factors = model.itemFactors.select(F.col("id").alias("item"), F.col("features").alias("vf"))

    dot = F.aggregate(
        F.zip_with("uf", "vf", lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )
    users = user_factors.withColumn("features", array_to_vector("uf"))
    clusters = KMeans(k=segments, seed=seed, maxIter=10, predictionCol="segment").fit(users)
    centres = tables["order_items"].sparkSession.createDataFrame(
        [(i, centre.tolist()) for i, centre in enumerate(clusters.clusterCenters())], "segment int, uf array<double>"
    )
    # Few centres, each against all products: one ranking per segment.
    rankings = item_factors.join(F.broadcast(centres), F.lit(True)).select("segment", "item", dot.alias("fit"))
    owned = ratings.groupBy("user").agg(F.collect_list("item").alias("owned"))
    buyers = clusters.transform(users).select("user", "segment", "uf").join(owned, "user")
    many = F.size("owned") + n > SHORT_LIST
    found = _from_short_lists(buyers.where(~many), rankings, item_factors, n)
    if not ratings.groupBy("user").count().where(F.col("count") + n > SHORT_LIST).isEmpty():
        found = found.unionByName(_from_whole_rankings(buyers.where(many), rankings, item_factors, n))
    best_first = Window.partitionBy("user").orderBy(F.desc("score"), "product_id")
    return (
        found.select("user", "item", dot.alias("score"))
        .join(products, "item")
        .withColumn("recommendation_rank", F.row_number().over(best_first).cast("int"))
        .join(customers, "user")
        .select("customer_id", "recommendation_rank", "product_id", "score")
    )
