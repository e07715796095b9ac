"""The leading products and sellers. Every stored fact counts, repeats included, and null measures add 0."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import (
    AMOUNT_TYPE,
    MEASURE_TYPES,
    measure_totals,
    sales_measures,
    sum_or_zero,
)
from tillhouse.functions.text import normalise_for_matching, non_blank
from tillhouse.model import (
    DIM_PET_CATEGORY,
    DIM_PRODUCT_CATEGORY,
    DIM_SELLER,
    DIM_STORE,
    FACT_SALES,
)
from tillhouse.operators.joins import lookup_join_all
from tillhouse.operators.ordering import SortedRows
from tillhouse.plans import star
from tillhouse.schema import Tables
from tillhouse.sources.scratch import checkpoint_rows


def top_products(warehouse: Tables, count: int = 5) -> DataFrame:
    """The product names with the highest revenue, across files, in each pair of product and pet category.

    Filtering straight on the rank lets each task keep only its own leaders before the window's shuffle.
    """
    categories = {
        table.primary_key: star.get_category_names(warehouse, table)
        for table in (DIM_PRODUCT_CATEGORY, DIM_PET_CATEGORY)
    }
    per_product = warehouse[FACT_SALES].groupBy("product_key").agg(*sales_measures())
    named = lookup_join_all(
        per_product.join(
            star.get_named_products(warehouse, *categories), "product_key"
        ),
        categories,
    )
    ranking = "PARTITION BY product_category, pet_category ORDER BY total_sales_amount DESC, product_name"
    return (
        named.groupBy("product_category", "pet_category", "product_name")
        .agg(*measure_totals())
        .withColumn("revenue_rank", F.expr(f"row_number() OVER ({ranking})"))
        .select(
            "product_category",
            "pet_category",
            "revenue_rank",
            "product_name",
            *MEASURE_TYPES,
        )
        .filter(f"revenue_rank <= {count}")
    )


def top_sellers(warehouse: Tables, ranks: int = 3) -> DataFrame:
    """Each store country's leading sellers, known across files by e-mail, with their share of its revenue."""
    stores = (
        warehouse[DIM_STORE]
        .filter(non_blank("country"))
        .selectExpr("store_key", "country AS store_country")
    )
    reachable = warehouse[DIM_SELLER].filter("trim(email) <> ''")
    sellers = reachable.select(
        "seller_key", normalise_for_matching("email").alias("seller_email")
    )
    per_pair = (
        warehouse[FACT_SALES].groupBy("store_key", "seller_key").agg(*sales_measures())
    )
    totals = checkpoint_rows(
        lookup_join_all(per_pair, {"store_key": stores, "seller_key": sellers})
        .groupBy("store_country", "seller_email")
        .agg(*measure_totals("sales_count", "total_sales_amount"))
    )
    rank = "rank() OVER (PARTITION BY store_country ORDER BY total_sales_amount DESC) AS revenue_rank"
    leaders = totals.selectExpr("*", rank).filter(f"revenue_rank <= {ranks}")
    # Summed apart from the window, which may then drop all but the leaders before it shuffles.
    countries = totals.groupBy("store_country").agg(
        F.expr("sum(total_sales_amount) AS country_amount")
    )
    return leaders.join(countries, "store_country").selectExpr(
        "store_country",
        "seller_email",
        "revenue_rank",
        "sales_count",
        "total_sales_amount",
        "try_divide(double(total_sales_amount), double(country_amount)) AS revenue_share",
    )


def abc_classes(facts: DataFrame) -> DataFrame:
    """All products that earned anything, ranked: A until 80% of revenue is reached, B until 95%, then C."""
    earning = (
        facts.filter("product_key IS NOT NULL")
        .groupBy("product_key")
        .agg(F.expr("sum(sale_total_amount) AS total_sales_amount"))
        .filter("total_sales_amount > 0")
    )
    ranked = SortedRows(earning, [F.desc("total_sales_amount"), "product_key"])
    overall = ranked.rows.agg(sum_or_zero("total_sales_amount")).collect()[0][0]
    cumulative = ranked.running_total(F.col("total_sales_amount")).cast(AMOUNT_TYPE)

    def starts_within(percent: int) -> str:
        return (
            f"(cumulative_amount - total_sales_amount) * 100 < {overall}BD * {percent}"
        )

    return ranked.rows.withColumns(
        {"revenue_rank": ranked.position(), "cumulative_amount": cumulative}
    ).selectExpr(
        *earning.columns,
        "revenue_rank",
        "cumulative_amount",
        f"CASE WHEN {starts_within(80)} THEN 'A' WHEN {starts_within(95)} THEN 'B' ELSE 'C' END AS abc_class",
    )
