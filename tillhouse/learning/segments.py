"""K-means buyer segmentation on recency, frequency and monetary value (RFM)."""

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.plans import star
from tillhouse.schema import Tables
from tillhouse.sources.scratch import materialize

RFM_FEATURES = ("recency_days", "purchase_days", "total_sales_amount")
# A standard deviation below this is floating-point noise on a constant feature.
_MIN_SPREAD = 1e-12
# K-means stops when the centroids converge, typically after a few dozen iterations.
MAX_PASSES = 10_000


def compute_rfm_features(warehouse: Tables) -> DataFrame:
    """Compute each buyer's recency in days, distinct purchase days and revenue from sales with a positive total."""
    sales_df = star.get_distinct_sales(
        warehouse, "customer_key", "date_key", "sale_total_amount"
    )
    buyers_df = materialize(
        star.with_buyer_and_date(sales_df.filter("sale_total_amount > 0"), warehouse)
        .groupBy("buyer")
        .agg(
            F.expr("max(full_date) AS last_date"),
            F.expr("count(DISTINCT full_date) AS purchase_days"),
            F.expr("sum(sale_total_amount) AS total_sales_amount"),
        )
    )
    latest_day = buyers_df.selectExpr(
        "coalesce(max(unix_date(last_date)), 0)"
    ).collect()[0][0]
    return buyers_df.selectExpr(
        "buyer",
        f"{latest_day} - unix_date(last_date) AS recency_days",
        *RFM_FEATURES[1:],
    )


def segment_buyers(
    rfm_df: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Add a 1-based ``segment`` column by clustering the log-transformed, standardised RFM features."""
    log_exprs = [f"log1p({feature})" for feature in RFM_FEATURES]
    moments = rfm_df.selectExpr(
        *(f"struct(avg({expr}), stddev_pop({expr}))" for expr in log_exprs)
    ).collect()[0]
    scaled_exprs = [
        f"({expr} - {mean!r}D) / {stddev!r}D"
        for expr, (mean, stddev) in zip(log_exprs, moments, strict=True)
        if (stddev or 0) > _MIN_SPREAD
    ]
    if not scaled_exprs:
        return rfm_df.selectExpr("*", "1 AS segment")
    features_df = rfm_df.withColumn(
        "features", array_to_vector(F.array(*map(F.expr, scaled_exprs)))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=MAX_PASSES, tol=0.01).fit(
        features_df
    )
    if model.summary.numIter >= MAX_PASSES:
        warnings.warn(
            f"the segments had not settled after {MAX_PASSES} passes",
            RuntimeWarning,
            stacklevel=2,
        )
    return model.transform(features_df).selectExpr(
        *rfm_df.columns, "prediction + 1 AS segment"
    )
