"""SCD Type 2 history for changes that the dimensions lose by keeping only each member's first record."""

from pyspark.sql import DataFrame

from tillhouse.functions.text import normalise_for_matching, non_blank
from tillhouse.operators.dedupe import deduplicate_by_key
from tillhouse.plans.records import parse_valid_records

ADDRESS_HISTORY = "customer_address_history"


def build_address_history(raw_df: DataFrame) -> DataFrame:
    """Build each buyer's address versions, valid from a sale date (inclusive) to the next change (exclusive).

    Only a buyer's first record of each day is used, so each window partition has at most one row per calendar day.
    """
    with_address_df = raw_df.filter("trim(customer_email) <> ''").filter(
        non_blank("customer_country", "customer_postal_code")
    )
    addresses_df = (
        parse_valid_records(with_address_df, ["sale_date"])
        .withColumnsRenamed(
            {"customer_country": "country", "customer_postal_code": "postal_code"}
        )
        .select(
            normalise_for_matching("customer_email").alias("buyer"),
            "sale_date",
            "raw_row_id",
            "country",
            "postal_code",
        )
    )
    window_sql = "OVER (PARTITION BY buyer ORDER BY sale_date)"
    return (
        deduplicate_by_key(addresses_df, ["buyer", "sale_date"], "raw_row_id")
        .selectExpr("*", f"lag((country, postal_code)) {window_sql} AS previous")
        .filter("previous IS DISTINCT FROM (country, postal_code)")
        .selectExpr(
            "buyer",
            f"row_number() {window_sql} AS version",
            "country",
            "postal_code",
            "sale_date AS valid_from",
            f"lead(sale_date) {window_sql} AS valid_to",
        )
    )
