"""Row count reports and standard data quality checks on the prior warehouse, run together or individually."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.registry import job
from tillhouse.model import FACT_SALES
from tillhouse.plans import quality
from tillhouse.sources.tables import read_prior_warehouse, raw_sales


@job
def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the raw table and the fact table."""
    return quality.count_table_rows(
        raw_sales(spark, data_dir), read_prior_warehouse(spark, data_dir)[FACT_SALES]
    )


@job
def rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw records per source file."""
    return quality.rows_per_file(raw_sales(spark, data_dir))


@job
def dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members of each dimension except the date dimension."""
    return quality.count_dimension_members(read_prior_warehouse(spark, data_dir))


@job
def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all fourteen checks and report each as PASS or FAIL with its count."""
    return quality.quality_report(
        raw_sales(spark, data_dir), read_prior_warehouse(spark, data_dir)
    )


def _run_quality_check(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return quality.quality_report(
        raw_sales(spark, data_dir), read_prior_warehouse(spark, data_dir), [name]
    )


@job
def raw_to_fact_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the fact table and the raw table have the same row count."""
    return _run_quality_check(spark, data_dir, "raw_to_fact_row_count")


@job
def fact_required_links_are_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that all five dimension keys are non-null in every fact row."""
    return _run_quality_check(spark, data_dir, "fact_required_links_are_not_null")


@job
def fact_business_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that fact rows are unique by source file and sale id."""
    return _run_quality_check(spark, data_dir, "fact_business_key_duplicates")


@job
def fact_orphan_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every fact row references an existing date."""
    return _run_quality_check(spark, data_dir, "fact_orphan_date_keys")


@job
def fact_orphan_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every fact row references an existing customer."""
    return _run_quality_check(spark, data_dir, "fact_orphan_customer_keys")


@job
def fact_orphan_seller_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every fact row references an existing seller."""
    return _run_quality_check(spark, data_dir, "fact_orphan_seller_keys")


@job
def fact_orphan_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every fact row references an existing product."""
    return _run_quality_check(spark, data_dir, "fact_orphan_product_keys")


@job
def fact_orphan_store_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every fact row references an existing store."""
    return _run_quality_check(spark, data_dir, "fact_orphan_store_keys")


@job
def dim_customer_business_key_duplicates(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Check that customers are unique by source file and id."""
    return _run_quality_check(spark, data_dir, "dim_customer_business_key_duplicates")


@job
def dim_seller_business_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that sellers are unique by source file and id."""
    return _run_quality_check(spark, data_dir, "dim_seller_business_key_duplicates")


@job
def dim_product_business_key_duplicates(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Check that products are unique by source file and id."""
    return _run_quality_check(spark, data_dir, "dim_product_business_key_duplicates")


@job
def dim_store_business_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that stores are unique by natural key."""
    return _run_quality_check(spark, data_dir, "dim_store_business_key_duplicates")


@job
def dim_supplier_business_key_duplicates(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Check that suppliers are unique by natural key."""
    return _run_quality_check(spark, data_dir, "dim_supplier_business_key_duplicates")


@job
def dim_category_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that neither category table contains duplicate names."""
    return _run_quality_check(spark, data_dir, "dim_category_duplicates")
