"""Employee segmentation by product usage mix, used to set allowances."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.operators.ledger import IS_OPEN_ISSUE
from dispense_recon.plans.reconciliation import Reconciliation
from dispense_recon.sources.workspace import materialize

_PRODUCT_FAMILY_SQL = "left(item, 2)"
_DISTANCE_SQL = """
    sqrt(aggregate(zip_with(shares, centre, (a, b) -> (a - b) * (a - b)), 0D, (sum, x) -> sum + x))
"""


def employee_usage_segments(spark: SparkSession, source: str) -> DataFrame:
    """Cluster employees into eight segments by the mix of products issued to them."""
    recon = Reconciliation.read(spark, source)
    return segment_employees(recon.ledger, recon.tables["inventory"])


def segment_employees(
    ledger: DataFrame,
    inventory: DataFrame,
    num_segments: int = 8,
    min_issues: int = 10,
    seed: int = 7,
) -> DataFrame:
    """Return each employee's k-means `segment` and their profile's `distance` from its centroid.

    A profile is the share of an employee's open issues in each product family (the first two
    characters of the item). Employees with fewer than `min_issues` open issues are excluded.
    """
    profiles = materialize(
        _build_usage_profiles(ledger, inventory, min_issues), "profiles"
    )
    profiles = profiles.withColumn("features", array_to_vector("shares"))
    # Spark's k-means fails with fewer than two distinct points.
    if profiles.selectExpr("min(shares) <=> max(shares)").first()[0]:
        assignments = profiles.withColumn("segment", F.lit(0))
    else:
        # The block solver fails when there are fewer distinct points than clusters.
        k_means = KMeans(
            k=num_segments,
            seed=seed,
            initSteps=5,
            maxIter=30,
            solver="row",
            predictionCol="segment",
        )
        assignments = k_means.fit(profiles).transform(profiles)
    # Recompute the centroids, since the fitted ones lag the final assignment by one iteration.
    centroids = assignments.groupBy("segment").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("centre")
    )
    return assignments.join(F.broadcast(centroids), "segment").selectExpr(
        "employee_id", "issues", "segment", f"{_DISTANCE_SQL} AS distance"
    )


def _build_usage_profiles(
    ledger: DataFrame, inventory: DataFrame, min_issues: int
) -> DataFrame:
    """Return each employee's `issues` count and `shares` array, one entry per product family."""
    families = inventory.selectExpr(f"sort_array(collect_set({_PRODUCT_FAMILY_SQL}))")
    return (
        ledger.where(IS_OPEN_ISSUE)
        .groupBy("employee_id", F.expr(f"{_PRODUCT_FAMILY_SQL} AS family"))
        .agg(F.expr("count(*) AS drawn"))
        .groupBy("employee_id")
        .agg(
            F.expr("sum(drawn) AS issues"),
            F.expr("map_from_entries(collect_list(struct(family, drawn))) AS drawn"),
        )
        .where(F.col("issues") >= min_issues)
        .withColumn("families", families.scalar())
        .selectExpr(
            "employee_id",
            "issues",
            "transform(families, family -> coalesce(drawn[family], 0) / issues) AS shares",
        )
    )
