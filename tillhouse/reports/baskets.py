"""Market basket analysis. A basket is one customer's purchases in one store on one day."""

from pyspark.sql import DataFrame

from tillhouse.functions.text import any_null
from tillhouse.model import FACT_SALES
from tillhouse.operators.cooccurrence import find_frequent_pairs
from tillhouse.operators.joins import lookup_join
from tillhouse.plans import star
from tillhouse.schema import Tables

_BASKET_KEY = ("customer_key", "store_key", "date_key")


def frequently_bought_together(warehouse: Tables) -> DataFrame:
    """Return product name pairs that co-occur in at least two baskets, with their basket count and lift."""
    facts = warehouse[FACT_SALES].filter(~any_null(*_BASKET_KEY))
    basket_items = lookup_join(
        facts, star.get_named_products(warehouse), "product_key"
    ).selectExpr(f"struct({', '.join(_BASKET_KEY)}) AS basket", "product_name AS item")
    return find_frequent_pairs(basket_items).withColumnsRenamed(
        {"item_a": "product_a", "item_b": "product_b"}
    )
