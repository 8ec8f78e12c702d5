"""Patient segmentation by allergen profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starchart.analytics.population import build_allergen_baskets
from starchart.operators.grouping import collect_distinct_values
from starchart.scratch import materialize
from starchart.sources.tables import Star


def segment_patients(star: Star, num_segments: int = 8, seed: int = 7) -> DataFrame:
    """Cluster patients with k-means on sparse, L2-normalized allergen vectors.

    Normalization keeps patients with many allergens from becoming outliers. Patients with
    identical allergens are aggregated into one weighted point before training.
    """
    baskets_df = materialize(build_allergen_baskets(star))
    output_columns = [
        "patient_id",
        F.size("codes").cast("bigint").alias("allergens"),
        "segment",
    ]
    if baskets_df.isEmpty():
        return baskets_df.withColumn("segment", F.lit(0)).select(*output_columns)

    # The model stores one weight per segment for each code in the allergen dimension.
    codes = collect_distinct_values(star.allergens, "allergen_code", most=5_000_000)
    vectorizer = CountVectorizerModel.from_vocabulary(
        codes, inputCol="codes", outputCol="present"
    )
    normalizer = Normalizer(inputCol="present", outputCol="features")

    def with_features(df: DataFrame) -> DataFrame:
        return normalizer.transform(vectorizer.transform(df))

    kmeans = KMeans(
        k=num_segments,
        weightCol="count",
        predictionCol="segment",
        seed=seed,
        maxIter=100,
    )
    model = kmeans.fit(with_features(baskets_df.groupBy("codes").count()))
    return model.transform(with_features(baskets_df)).select(*output_columns)
