"""Snowflake schema for pet shop sales: one raw table, eight dimensions and one fact table.

Sale, customer, seller and product ids restart in every file, so the file name is part of their business
keys. Stores and suppliers have no source id and are identified by a hash of their attributes. The product
category, pet category and supplier are referenced by the product dimension rather than by the fact table.
"""

from dataclasses import replace

from tillhouse.schema import Bounds, Field, Table

# The 50 fields of a sales CSV file, in column order.
CSV_FIELDS = (
    "id",
    "customer_first_name",
    "customer_last_name",
    "customer_age",
    "customer_email",
    "customer_country",
    "customer_postal_code",
    "customer_pet_type",
    "customer_pet_name",
    "customer_pet_breed",
    "seller_first_name",
    "seller_last_name",
    "seller_email",
    "seller_country",
    "seller_postal_code",
    "product_name",
    "product_category",
    "product_price",
    "product_quantity",
    "sale_date",
    "sale_customer_id",
    "sale_seller_id",
    "sale_product_id",
    "sale_quantity",
    "sale_total_price",
    "store_name",
    "store_location",
    "store_city",
    "store_state",
    "store_country",
    "store_phone",
    "store_email",
    "pet_category",
    "product_weight",
    "product_color",
    "product_size",
    "product_brand",
    "product_material",
    "product_description",
    "product_rating",
    "product_reviews",
    "product_release_date",
    "product_expiry_date",
    "supplier_name",
    "supplier_contact",
    "supplier_email",
    "supplier_phone",
    "supplier_address",
    "supplier_city",
    "supplier_country",
)

MONEY_TYPE = "decimal(12,2)"
NON_NEGATIVE = Bounds(0)

# Numeric and date fields, in column order, with their data types and valid ranges.
TYPED_FIELDS = {
    field.name: field
    for field in (
        Field("id", "int"),
        Field("customer_age", "int", bounds=NON_NEGATIVE),
        Field("product_price", MONEY_TYPE, bounds=NON_NEGATIVE),
        Field("product_quantity", "int", bounds=NON_NEGATIVE),
        Field("sale_date", "date"),
        Field("sale_customer_id", "int"),
        Field("sale_seller_id", "int"),
        Field("sale_product_id", "int"),
        Field("sale_quantity", "int", bounds=NON_NEGATIVE),
        Field("sale_total_price", MONEY_TYPE, bounds=NON_NEGATIVE),
        Field("product_weight", "decimal(10,2)", bounds=NON_NEGATIVE),
        Field("product_rating", "decimal(3,1)", bounds=Bounds(0, 5)),
        Field("product_reviews", "int", bounds=NON_NEGATIVE),
        Field("product_release_date", "date"),
        Field("product_expiry_date", "date"),
    )
}


def get_entity_fields(entity: str) -> tuple[str, ...]:
    """Return the CSV fields for an entity such as ``store``, in column order."""
    return tuple(name for name in CSV_FIELDS if name.startswith(f"{entity}_"))


# Natural keys that are not in the source file and are derived by hashing several CSV fields.
NATURAL_KEYS = {
    "store_natural_key": get_entity_fields("store"),
    "supplier_natural_key": get_entity_fields("supplier"),
}


def _key(name: str) -> Field:
    return Field(name, "bigint", required=True)


def _foreign_key_field(parent: Table) -> Field:
    return replace(parent.fields[0], parent=parent)


def _field_from_source(name: str, source: str, required: bool = False) -> Field:
    """Define a column mapped from a source field, inheriting its data type and valid range."""
    return replace(
        TYPED_FIELDS.get(source, Field(source)),
        name=name,
        source=source,
        required=required,
    )


def _attribute_fields(entity: str, *names: str) -> list[Field]:
    """Define nullable columns, each mapped from the CSV field ``<entity>_<name>``."""
    return [_field_from_source(name, f"{entity}_{name}") for name in names]


_SOURCE_FILE_FIELD = _field_from_source("source_file", "source_file", required=True)

RAW_SALES = Table(
    "raw_sales",
    (
        _key("raw_row_id"),
        Field("source_file", required=True),
        Field("source_row_number", "int", required=True),
        Field("imported_at", "timestamp", required=True),
        *map(Field, CSV_FIELDS),
    ),
    business_key=("source_file", "source_row_number"),
)

DIM_DATE = Table(
    "dim_date",
    (
        Field("date_key", "int", required=True),
        _field_from_source("full_date", "sale_date", required=True),
        Field("year", "smallint", required=True),
        Field("quarter", "smallint", required=True, bounds=Bounds(1, 4)),
        Field("month", "smallint", required=True, bounds=Bounds(1, 12)),
        Field("day", "smallint", required=True, bounds=Bounds(1, 31)),
        Field("day_of_week", "smallint", required=True, bounds=Bounds(1, 7)),
    ),
    business_key=("full_date",),
)

DIM_PRODUCT_CATEGORY = Table(
    "dim_product_category",
    (
        _key("product_category_key"),
        _field_from_source("category_name", "product_category", required=True),
    ),
    business_key=("category_name",),
)

DIM_PET_CATEGORY = Table(
    "dim_pet_category",
    (
        _key("pet_category_key"),
        _field_from_source("category_name", "pet_category", required=True),
    ),
    business_key=("category_name",),
)

DIM_CUSTOMER = Table(
    "dim_customer",
    (
        _key("customer_key"),
        _SOURCE_FILE_FIELD,
        _field_from_source("source_customer_id", "sale_customer_id", required=True),
        *_attribute_fields(
            "customer",
            "first_name",
            "last_name",
            "age",
            "email",
            "country",
            "postal_code",
        ),
        *_attribute_fields("customer", "pet_type", "pet_name", "pet_breed"),
    ),
    business_key=("source_file", "source_customer_id"),
)

DIM_SELLER = Table(
    "dim_seller",
    (
        _key("seller_key"),
        _SOURCE_FILE_FIELD,
        _field_from_source("source_seller_id", "sale_seller_id", required=True),
        *_attribute_fields(
            "seller", "first_name", "last_name", "email", "country", "postal_code"
        ),
    ),
    business_key=("source_file", "source_seller_id"),
)

DIM_STORE = Table(
    "dim_store",
    (
        _key("store_key"),
        _field_from_source("store_natural_key", "store_natural_key", required=True),
        _field_from_source("store_name", "store_name"),
        *_attribute_fields(
            "store", "location", "city", "state", "country", "phone", "email"
        ),
    ),
    business_key=("store_natural_key",),
)

DIM_SUPPLIER = Table(
    "dim_supplier",
    (
        _key("supplier_key"),
        _field_from_source(
            "supplier_natural_key", "supplier_natural_key", required=True
        ),
        _field_from_source("supplier_name", "supplier_name"),
        _field_from_source("contact_name", "supplier_contact"),
        *_attribute_fields("supplier", "email", "phone", "address", "city", "country"),
    ),
    business_key=("supplier_natural_key",),
)

DIM_PRODUCT = Table(
    "dim_product",
    (
        _key("product_key"),
        _SOURCE_FILE_FIELD,
        _field_from_source("source_product_id", "sale_product_id", required=True),
        _field_from_source("product_name", "product_name"),
        *map(
            _foreign_key_field, (DIM_PRODUCT_CATEGORY, DIM_PET_CATEGORY, DIM_SUPPLIER)
        ),
        _field_from_source("price", "product_price"),
        _field_from_source("stock_quantity", "product_quantity"),
        *_attribute_fields(
            "product", "weight", "color", "size", "brand", "material", "description"
        ),
        *_attribute_fields(
            "product", "rating", "reviews", "release_date", "expiry_date"
        ),
    ),
    business_key=("source_file", "source_product_id"),
)

FACT_SALES = Table(
    "fact_sales",
    (
        _key("sale_key"),
        _SOURCE_FILE_FIELD,
        _field_from_source("source_sale_id", "id", required=True),
        *map(
            _foreign_key_field,
            (DIM_DATE, DIM_CUSTOMER, DIM_SELLER, DIM_PRODUCT, DIM_STORE),
        ),
        _field_from_source("sale_quantity", "sale_quantity", required=True),
        _field_from_source("unit_price", "product_price"),
        _field_from_source("sale_total_amount", "sale_total_price", required=True),
    ),
    business_key=("source_file", "source_sale_id"),
)

# Dimensions that depend only on the raw table. The product dimension depends on three of them; the fact loads last.
INDEPENDENT_DIMENSIONS = (
    DIM_DATE,
    DIM_PRODUCT_CATEGORY,
    DIM_PET_CATEGORY,
    DIM_CUSTOMER,
    DIM_SELLER,
    DIM_STORE,
    DIM_SUPPLIER,
)
DIMENSIONS = (*INDEPENDENT_DIMENSIONS, DIM_PRODUCT)
WAREHOUSE_TABLES = (*DIMENSIONS, FACT_SALES)
LINKS = tuple(link for table in WAREHOUSE_TABLES for link in table.links)
