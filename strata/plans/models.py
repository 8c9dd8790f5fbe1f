"""Learned jobs built on Spark MLlib: delivery zones by k-means over address coordinates and a
category classifier over the names and package types of product listings.

Both train with Spark's distributed estimators (k-means|| initialisation, Lloyd iterations and a
multinomial naive Bayes fit are aggregations over partitions) and score with plain projections, so
neither moves data through the driver beyond the fitted model (k centres, or one weight per word
and category)."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import feeds
from strata.functions.geo import haversine_km
from strata.functions.text import normalize_category
from strata.plans.analytics import standardize_addresses
from strata.plans.current import current_addresses


#: Steps that k-means may take. It stops by itself, since no step makes the zones less compact.
NO_LIMIT = 2**31 - 1
WORD_BREAK = r"[^\p{L}\p{N}]+"


def delivery_zones(addresses: DataFrame, zones: int = 12, seed: int = 7) -> DataFrame:
    """Each current address with usable coordinates assigned to one of `zones` compact zones:
    k-means on the coordinates projected to an approximately equal-distance plane (longitude scaled
    by the cosine of the mean latitude), repeated until the centres rest. Returns address_id, client_id, lat, lon, zone, the zone
    centre and the great-circle distance to it."""
    pts = standardize_addresses(current_addresses(addresses)).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    mean_lat = pts.agg(F.avg("lat")).first()[0]
    if mean_lat is None:
        return pts.select("address_id", "client_id", "lat", "lon", F.lit(None).cast("int").alias("zone"),
                          F.lit(None).cast("double").alias("zone_lat"), F.lit(None).cast("double").alias("zone_lon"),
                          F.lit(None).cast("double").alias("distance_km"))
    import math

    scale = math.cos(math.radians(mean_lat))
    plane = pts.withColumn("x", F.col("lon") * scale).withColumn("y", F.col("lat"))
    features = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(plane).persist()
    model = KMeans(k=zones, seed=seed, maxIter=NO_LIMIT, initMode="k-means||", featuresCol="features",
                   predictionCol="zone").fit(features)
    centres = model.clusterCenters()
    centre_lat = F.element_at(F.array(*[F.lit(float(c[1])) for c in centres]), F.col("zone") + 1)
    centre_lon = F.element_at(F.array(*[F.lit(float(c[0]) / scale) for c in centres]), F.col("zone") + 1)
    scored = model.transform(features)
    return scored.select(
        "address_id", "client_id", "lat", "lon", F.col("zone").cast("int").alias("zone"),
        centre_lat.alias("zone_lat"), centre_lon.alias("zone_lon"),
        haversine_km(F.col("lat"), F.col("lon"), centre_lat, centre_lon).alias("distance_km"),
    )


def run_delivery_zone_clusters(spark: SparkSession, feed_dir: str) -> DataFrame:
    """`delivery_zones` over the feed tables in `feed_dir`."""
    return delivery_zones(feeds.addresses(spark, feed_dir))


def listing_text(listings: DataFrame) -> DataFrame:
    """Listings with `text`, the name followed by the package type names, and `label_text`, the
    category trimmed and lower-cased. Null names and package types add no words."""
    return listings.select(
        "listing_id", F.concat_ws(" ", "name", F.array_join("package_types", " ")).alias("text"),
        normalize_category(F.col("category")).alias("label_text"),
    )


def category_pipeline(words: int) -> Pipeline:
    """Word counts of the text over a vocabulary of up to `words` words, and a multinomial naive Bayes
    model over the normalised category; without a known word it falls back to the category prior.
    Smoothing is light because most words are series names that occur only a few times."""
    return Pipeline(stages=[
        StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="skip"),
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=WORD_BREAK, toLowercase=True),
        CountVectorizer(inputCol="tokens", outputCol="features", vocabSize=words),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=0.1),
    ])


def train_category_model(labelled: DataFrame):
    """Fit the category pipeline on rows with `text` and `label_text`, over all their words."""
    words = labelled.select(F.explode(F.split(F.lower("text"), WORD_BREAK))).distinct().count()
    return category_pipeline(max(1, words)).fit(labelled)


def predict_categories(model, rows: DataFrame) -> DataFrame:
    """Rows with `predicted_category` and its probability."""
    labels = model.stages[0].labels
    scoring = PipelineModel(stages=model.stages[1:])  # the label indexer is only needed to train
    scored = scoring.transform(rows)
    decode = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    return decode.transform(scored).withColumn("probability", F.array_max(vector_to_array("probability")))


def product_category_classifier(listings: DataFrame, hold_out: int = 5) -> DataFrame:
    """(listing_id, category, predicted) for listings without a category and for those held out, whose
    listing_id is divisible by `hold_out`. The model learns from all other listings, so the held-out
    categories measure its accuracy."""
    rows = listing_text(listings)
    held_out = F.col("listing_id") % hold_out == 0
    model = train_category_model(rows.where(~held_out & (F.col("label_text") != "")))
    asked = rows.where(held_out | F.col("label_text").isNull()).withColumnRenamed("label_text", "category")
    return predict_categories(model, asked).select("listing_id", "category", F.col("predicted_category").alias("predicted"))


def run_product_category_classifier(spark: SparkSession, feed_dir: str) -> DataFrame:
    """`product_category_classifier` over the listings in `feed_dir`."""
    return product_category_classifier(feeds.listings(spark, feed_dir))
