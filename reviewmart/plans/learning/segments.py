"""Cluster authors by activity, recommendation rate, playtime and library size."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit

from reviewmart.plans.learning.outcomes import log1p_sql
from reviewmart.sources.scratch import materialize_with_metrics

AUTHOR_FEATURES = {
    "activity": log1p_sql("count(*)"),
    "approval": "avg(int(recommended))",
    "playtime": log1p_sql("avg(author_playtime_forever)"),
    "library": log1p_sql("max(author_num_games_owned)"),
}


def cluster_authors(
    reviews: DataFrame, num_clusters: int = 5, seed: int = 42
) -> DataFrame:
    """Return each author's features and k-means ``segment``, fitted on non-constant features scaled to unit variance."""
    author_features = reviews.groupBy("author_steamid").agg(
        *(
            expr(feature_sql).alias(name)
            for name, feature_sql in AUTHOR_FEATURES.items()
        )
    )
    stddev_exprs = {
        name: expr(f"IF(min({name}) < max({name}), stddev_pop({name}), NULL)")
        for name in AUTHOR_FEATURES
    }
    authors, stddevs = materialize_with_metrics(author_features, **stddev_exprs)
    scaled_features = [
        col(name) / stddevs[name] for name in AUTHOR_FEATURES if stddevs[name]
    ]
    if not scaled_features:
        return authors.withColumn("segment", lit(0))
    vectorized = authors.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    ).fit(vectorized)
    return model.transform(vectorized).drop("features")
