"""K-means clustering of users by behaviour, as an alternative to the fixed segment thresholds."""

from __future__ import annotations

from functools import partial
from operator import itemgetter

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, expr

from stubmill.learning.registry import ModelRegistry
from stubmill.models.intermediate import user_stats_from_sources
from stubmill.operators.scratch import (
    materialize,
    materialize_with_metrics,
    temporary_results,
)
from stubmill.session import run_concurrently, create_local_df
from stubmill.sources import Sources
from stubmill.warehouse import TableSpec, Warehouse

ASSIGNMENTS = TableSpec("predictions", "buyer_clusters")
CENTRES = TableSpec("models", "buyer_cluster_centres")

BEHAVIOUR_COLUMNS = ("total_purchases", "total_spent", "total_listings")
# All three features are heavy-tailed, so they are log-transformed.
_FEATURE_EXPRESSIONS = tuple(
    f"log1p(greatest({column}, 0))" for column in BEHAVIOUR_COLUMNS
)
_SPEND_SORT_KEY = itemgetter(BEHAVIOUR_COLUMNS.index("total_spent"))
# K-means can converge to a poor local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 4


def _build_weighted_points(users: DataFrame) -> tuple[DataFrame, int]:
    """Return each distinct ``point`` with its user ``count``, and the total number of points."""
    point = array(*map(expr, _FEATURE_EXPRESSIONS)).alias("point")
    points, metrics = materialize_with_metrics(
        users.groupBy(point).count(), count("*").alias("points")
    )
    return points, metrics["points"]


def fit_centres(users: DataFrame, clusters: int) -> tuple[list[list[float]], float]:
    """Return the cluster centres, ordered by spend, and the weighted within-cluster sum of squared distances."""
    points, num_points = _build_weighted_points(users)
    if num_points <= clusters:
        return (
            sorted(
                (row["point"] for row in points.take(clusters)), key=_SPEND_SORT_KEY
            ),
            0.0,
        )
    vectors = points.select(array_to_vector("point").alias("features"), "count")
    estimators = (
        KMeans(k=clusters, seed=seed, weightCol="count", maxIter=50, tol=5e-3)
        for seed in range(NUM_INITIALIZATIONS)
    )
    models = run_concurrently(
        users.sparkSession,
        [partial(estimator.fit, vectors) for estimator in estimators],
    )
    best = min(models, key=lambda model: model.summary.trainingCost)
    return (
        sorted(
            (centre.tolist() for centre in best.clusterCenters()), key=_SPEND_SORT_KEY
        ),
        best.summary.trainingCost,
    )


def assign_clusters(users: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Add the index of the nearest centre as ``cluster_id``."""
    distances = ", ".join(
        " + ".join(
            f"pow({expression} - {value!r}D, 2)"
            for expression, value in zip(_FEATURE_EXPRESSIONS, centre)
        )
        for centre in centres
    )
    return users.withColumn(
        "_distances", expr(f"CAST(array({distances}) AS ARRAY<DOUBLE>)")
    ).selectExpr(
        *users.columns,
        "int(array_position(_distances, array_min(_distances)) - 1) AS cluster_id",
    )


def buyer_clusters(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    clusters: int = 6,
) -> DataFrame:
    """Cluster users by purchases, spend and listings, and store the centres and assignments."""
    warehouse = Warehouse(spark, warehouse_dir)
    with temporary_results():
        users = materialize(
            user_stats_from_sources(Sources(spark, data_dir)).select(
                "user_id", *BEHAVIOUR_COLUMNS
            )
        )
        centres, cost = fit_centres(users, clusters)
        schema = "cluster_id int, " + ", ".join(
            f"log_{column} double" for column in BEHAVIOUR_COLUMNS
        )
        centres_df = create_local_df(
            spark,
            [(cluster_id, *centre) for cluster_id, centre in enumerate(centres)],
            schema,
        )
        outputs = {CENTRES: centres_df, ASSIGNMENTS: assign_clusters(users, centres)}
        run_concurrently(
            spark,
            [
                partial(warehouse.table(spec).replace, df)
                for spec, df in outputs.items()
            ],
        )
    ModelRegistry(warehouse, ASSIGNMENTS.name).record(
        {"centres": centres}, squared_distances=cost
    )
    return warehouse.read(ASSIGNMENTS)
