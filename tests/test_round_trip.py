"""Tests for the round-trip audit, using synthetic sales data."""

from tests.made_up import create_raw_sales_df, make_record
from tests.sessions import changed_settings, recorded_stages
from tillhouse.audits.round_trip import compare_with_source
from tillhouse.model import CSV_FIELDS, RAW_SALES, TYPED_FIELDS
from tillhouse.plans import refresh

SALES, MEMBERS = 10_000, 1_000


def test_counts_every_sale_without_shuffling_all_columns(spark, store, tmp_path):
    string_exprs = {
        name: f"'{name} ' || n % {MEMBERS}"
        for name in CSV_FIELDS
        if name not in TYPED_FIELDS
    }
    column_exprs = {
        **string_exprs,
        **dict.fromkeys(
            ("sale_customer_id", "sale_seller_id", "sale_product_id"),
            f"string(n % {MEMBERS})",
        ),
        "raw_row_id": "n",
        # The last record duplicates the first record's ID, so it is not loaded as a sale.
        "id": f"string(n % {SALES})",
        "customer_email": f"IF(n > 7000, 'changed', {string_exprs['customer_email']})",
        "seller_email": f"IF(n = 5, '', {string_exprs['seller_email']})",
        "product_color": f"IF(n IN (2007, 3007), NULL, {string_exprs['product_color']})",
        "product_weight": "IF(n > 5000, '2.00', '2')",
        "product_price": "IF(n IN (8, 9), 'free', '2')",
        "supplier_city": f"IF(n = 4011, 'elsewhere', {string_exprs['supplier_city']})",
    }
    records_df = (
        spark.range(1, SALES + 2, 1, 1)
        .toDF("n")
        .crossJoin(create_raw_sales_df(spark, make_record()))
    )
    records_df = records_df.selectExpr(
        *(f"{column_exprs.get(name, name)} AS {name}" for name in RAW_SALES.columns)
    )
    records_df.write.parquet(str(tmp_path / "raw"))
    raw_df = spark.read.parquet(str(tmp_path / "raw"))
    warehouse = refresh.refresh_warehouse(refresh.Load(store), raw_df)

    with changed_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ), recorded_stages(spark) as stages:
        report = compare_with_source(
            raw_df, store.read(refresh.REJECTED_RECORDS), warehouse
        ).collect()

    expected = dict.fromkeys(CSV_FIELDS, (SALES, 0, 0, 0, None)) | {
        "customer_email": (SALES - 3000, 0, 0, 3000, 7001),
        "seller_email": (SALES - 9, 9, 0, 0, 1005),
        "product_color": (SALES - 2, 0, 2, 0, 2007),
        "product_price": (SALES - 2, 2, 0, 0, 8),
        "supplier_city": (SALES - 1, 0, 0, 1, 4011),
    }
    assert [(row[0], row[1:]) for row in report] == list(expected.items())
    assert (
        sum(stage.shuffleWriteBytes() for stage in stages) < 8 * len(CSV_FIELDS) * SALES
    )
