from pyspark.sql import functions as F

from strata import feeds
from strata.plans import models


def test_category_classifier_learns_a_real_signal(spark):
    # Made-up products whose names carry their category.
    words = {"desks": ["desk", "workstation"], "beds": ["bed", "frame"], "lamps": ["lamp", "light"]}
    rows = []
    for i in range(600):
        cat = list(words)[i % 3]
        rows.append((i, f"ITEM{i} {words[cat][i % 2]} box", cat))
    df = spark.createDataFrame(rows, "id long, text string, label_text string")
    train, test = df.randomSplit([0.8, 0.2], seed=3)
    scored = models.predict_categories(models.train_category_model(train), test)
    accuracy = scored.where(F.col("predicted_category") == F.col("label_text")).count() / scored.count()
    assert accuracy > 0.95


def test_category_classifier_accuracy_on_held_out_listings(spark, sf001):
    out = models.run_product_category_classifier(spark, sf001).where(F.col("category").isNotNull())
    accuracy = out.agg(F.avg((F.col("predicted") == F.col("category")).cast("int"))).first()[0]
    assert accuracy >= 0.75


def test_classifier_labels_held_out_and_missing_categories(spark, odd):
    listings = feeds.listings(spark, odd)
    out = models.run_product_category_classifier(spark, odd)
    assert out.count() == listings.where((F.col("listing_id") % 5 == 0) | F.col("category").isNull()).count()
    assert out.where(F.col("predicted").isNull()).count() == 0


def test_delivery_zones_assign_nearest_centre(spark, sf0001):
    zones = models.run_delivery_zone_clusters(spark, sf0001).collect()
    assert zones
    centres = {r["zone"]: (r["zone_lat"], r["zone_lon"]) for r in zones}
    assert len(centres) == 12
    import math

    mean_lat = sum(r["lat"] for r in zones) / len(zones)
    scale = math.cos(math.radians(mean_lat))

    def d2(r, c):
        return ((r["lon"] - c[1]) * scale) ** 2 + (r["lat"] - c[0]) ** 2

    for r in zones:
        best = min(d2(r, c) for c in centres.values())
        assert d2(r, centres[r["zone"]]) <= best + 1e-9
