"""Jobs that profile the raw table and audit file deliveries, prices and data loss caused by the load rules."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audits import deliveries, losses, prices, profiles
from tillhouse.jobs.registry import job
from tillhouse.sources.tables import read_prior_warehouse, raw_sales


@job
def raw_to_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the records and revenue lost between the raw table and the fact table, per file."""
    return losses.reconcile(raw_sales(spark, data_dir))


@job
def natural_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct stores or suppliers whose hash keys collide because the delimiter is not escaped."""
    return losses.natural_key_collisions(raw_sales(spark, data_dir))


@job
def customer_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the customer attributes discarded because deduplication keeps the first record."""
    return losses.find_customer_conflicts(raw_sales(spark, data_dir))


@job
def category_reassignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the revenue that the category mart attributes to a different category than the source records."""
    return losses.category_reassignment(raw_sales(spark, data_dir))


@job
def sale_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing records from gaps in each file's sale ids."""
    return deliveries.sale_id_gaps(raw_sales(spark, data_dir))


@job
def duplicate_file_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files redelivered under another name, whose sales would be double-counted."""
    return deliveries.find_duplicate_deliveries(raw_sales(spark, data_dir))


@job
def sale_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per file, totals that are not quantity times price and sale prices that differ from the list price."""
    return prices.audit_prices(read_prior_warehouse(spark, data_dir))


@job
def sale_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag totals far above the product's typical total, such as cents entered as whole currency units."""
    return prices.find_amount_outliers(read_prior_warehouse(spark, data_dir))


@job
def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all fifty raw fields for blanks, distinct values, length and the most frequent value."""
    return profiles.profile_columns(raw_sales(spark, data_dir))


@job
def field_dependency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the dimensional model by measuring each field's functional dependency on each file-scoped id."""
    return profiles.profile_functional_dependencies(raw_sales(spark, data_dir))


@job
def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each dimension's row count before running the load."""
    return profiles.estimate_dimension_sizes(raw_sales(spark, data_dir))


@job
def heavy_hitter_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that cause data skew: stores, suppliers and files with at least 1% of the records."""
    return profiles.find_heavy_hitters(raw_sales(spark, data_dir))


@job
def stratified_record_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a deterministic 2% sample of each file, for manually checking a load against its sources."""
    return profiles.sample_per_file(raw_sales(spark, data_dir))
