"""Customer, product and salesperson dimensions and their placeholder members.

Source members come from the partner, article, stock and salesperson tables.
The monthly feed adds members the sources lack: one placeholder customer,
one placeholder salesperson and one inferred product per unknown item. A
reload keeps the keys of surviving members and keeps the monthly members
until the source supplies their code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.operators.concurrency import broadcast_if_small
from starload.functions import member_name, null_default, round_cents, truncate_to_int
from starload.operators.keys import append_members, merge_members
from starload.schemas import DIM_CUSTOMER, DIM_PRODUCT, DIM_SALESPERSON

CUSTOMER_COLUMNS = [f.name for f in DIM_CUSTOMER.fields]
PRODUCT_COLUMNS = [f.name for f in DIM_PRODUCT.fields]
SALESPERSON_COLUMNS = [f.name for f in DIM_SALESPERSON.fields]

# Defaults written for missing source values.
NO_COUNTRY = "NA"
NO_ZONE = "Sin Zona"
NO_BRAND = "Sin Marca"
NO_SUPPLIER = "NA"

# The placeholder customer and salesperson that monthly facts are booked to,
# and the fixed attributes of products inferred from the monthly feed.
PLACEHOLDER_CUSTOMER = ("DUMMY_JSON", "Cliente JSON", "C", "XXX", "Desconocido")
PLACEHOLDER_SALESPERSON = (-1, "Vendedor JSON")
INFERRED_PRODUCT_PREFIX = "Producto "
INFERRED_BRAND = "Desconocido"
INFERRED_SUPPLIER = "DUMMY"
INFERRED_WAREHOUSE = ("WH01", "Warehouse JSON")
FIRST_SEEN = ["first_file", "first_period_pos", "first_sale_pos"]


def code_names(codes: DataFrame) -> DataFrame:
    # Code tables are small and fixed in size; one name per code, never a fan-out.
    return broadcast_if_small(codes.groupBy("Code").agg(F.max("Name").alias("_name")))


def customer_members(partners: DataFrame, zones: DataFrame) -> DataFrame:
    """Partners of type exactly ``C`` with zone name and defaults (no keys)."""
    customers = partners.where(F.col("CardType") == F.lit("C"))
    joined = customers.join(code_names(zones), F.col("U_Zona") == F.col("Code"), "left")
    return joined.select(
        F.col("CardCode").alias("cardCode"),
        F.col("CardName").alias("cardName"),
        F.col("CardType").alias("cardType"),
        null_default("Country", NO_COUNTRY).alias("country"),
        null_default("_name", NO_ZONE).alias("zone"),
    )


def product_members(articles: DataFrame, brands: DataFrame, stock: DataFrame) -> DataFrame:
    """Every article with brand name, whole stock and mean warehouse cost.

    The stock rows are aggregated per item before the join (partial
    aggregation happens map-side), so the join sees one row per item.
    """
    cost = stock.groupBy("ItemCode").agg(
        (F.sum("AvgPrice") / F.count("AvgPrice")).alias("_mean_cost")
    )
    joined = (
        articles.join(code_names(brands), F.col("U_Marca") == F.col("Code"), "left")
        .join(cost, "ItemCode", "left")
    )
    return joined.select(
        F.col("ItemCode").alias("itemCode"),
        F.col("ItemName").alias("itemName"),
        null_default("_name", NO_BRAND).alias("brand"),
        truncate_to_int("OnHand").alias("onHand"),
        round_cents(F.coalesce(F.col("_mean_cost"), F.lit(0))).alias("avgPrice"),
        null_default("CardCode", NO_SUPPLIER).alias("cardCode"),
        F.lit(None).cast("string").alias("whsCode"),
        F.lit(None).cast("string").alias("whsName"),
    )


def salesperson_members(salespeople: DataFrame) -> DataFrame:
    """Salespeople whose ``Active`` is exactly ``Y``."""
    return salespeople.where(F.col("Active") == F.lit("Y")).select(
        F.col("SlpCode").alias("slpCode"),
        F.col("SlpName").alias("slpName"),
        F.col("Active").alias("active"),
        F.col("U_Gestor").alias("gestor"),
    )


def is_placeholder_customer() -> Column:
    return F.col("cardCode") == F.lit(PLACEHOLDER_CUSTOMER[0])


def is_inferred_product() -> Column:
    return F.col("whsName") == F.lit(INFERRED_WAREHOUSE[1])


def is_placeholder_salesperson() -> Column:
    # Source members are always active 'Y'; the placeholder carries no flag.
    return F.col("active").isNull()


def build_dim_customer(partners: DataFrame, zones: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """``DIM_Customer``: keys from 1 in ``cardCode`` order, stable on reload."""
    return merge_members(
        customer_members(partners, zones), existing, ["cardCode"], "idCustomer", CUSTOMER_COLUMNS,
        keep_unsupplied=is_placeholder_customer(),
    )


def build_dim_product(
    articles: DataFrame, brands: DataFrame, stock: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """``DIM_Product``: keys from 1 in ``itemCode`` order, stable on reload."""
    return merge_members(
        product_members(articles, brands, stock), existing, ["itemCode"], "idProduct", PRODUCT_COLUMNS,
        keep_unsupplied=is_inferred_product(),
    )


def build_dim_salesperson(salespeople: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """``DIM_SalesPerson``: keys from 1 in numeric ``slpCode`` order."""
    return merge_members(
        salesperson_members(salespeople), existing, ["slpCode"], "idSalesPerson", SALESPERSON_COLUMNS,
        keep_unsupplied=is_placeholder_salesperson(),
    )


def ensure_member(dim: DataFrame, natural: str, id_col: str, member: tuple, columns: list[str], schema: str) -> tuple[DataFrame, int]:
    """Add one fixed member unless its natural key exists; return the
    dimension and the member's key (the highest one if the key repeats).

    One aggregation finds both the existing key and the current maximum, so
    a placeholder costs one small job.
    """
    code = member[0]
    found = dim.agg(
        F.max(F.when(F.col(natural) == F.lit(code), F.col(id_col))).alias("_have"),
        F.max(id_col).alias("_top"),
    ).first()
    if found["_have"] is not None:
        return dim.select(*columns), int(found["_have"])
    key = int(found["_top"] or 0) + 1
    spark = dim.sparkSession
    row = spark.createDataFrame([member], schema).select(F.lit(key).cast("bigint").alias(id_col), "*")
    return dim.select(*columns).unionByName(row.select(*columns)), key


def ensure_placeholder_customer(customers: DataFrame) -> tuple[DataFrame, int]:
    """Add the monthly feed's placeholder customer unless its code exists."""
    return ensure_member(
        customers, "cardCode", "idCustomer", PLACEHOLDER_CUSTOMER, CUSTOMER_COLUMNS,
        "cardCode string, cardName string, cardType string, country string, zone string",
    )


def ensure_placeholder_salesperson(salespeople: DataFrame) -> tuple[DataFrame, int]:
    """Add the placeholder salesperson (next free key) unless its code exists."""
    return ensure_member(
        salespeople, "slpCode", "idSalesPerson", (PLACEHOLDER_SALESPERSON[0], PLACEHOLDER_SALESPERSON[1], None, None),
        SALESPERSON_COLUMNS, "slpCode int, slpName string, active string, gestor string",
    )


def inferred_products(first_seen: DataFrame) -> DataFrame:
    """Product members for unknown items, with where in the feed each was first seen."""
    return first_seen.select(
        F.col("item").alias("itemCode"),
        member_name(F.col("item"), INFERRED_PRODUCT_PREFIX).alias("itemName"),
        F.lit(INFERRED_BRAND).alias("brand"),
        F.lit(0).cast("int").alias("onHand"),
        F.col("first_price").alias("avgPrice"),
        F.lit(INFERRED_SUPPLIER).alias("cardCode"),
        F.lit(INFERRED_WAREHOUSE[0]).alias("whsCode"),
        F.lit(INFERRED_WAREHOUSE[1]).alias("whsName"), *FIRST_SEEN,
    )


def add_inferred_products(products: DataFrame, first_seen: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Extend the product dimension with inferred members; existing members never change.

    Keys follow the order in which the feed first shows the items, so loading
    its files one by one gives the same keys as loading them together.
    """
    return append_members(inferred_products(first_seen), products, ["itemCode"], "idProduct", PRODUCT_COLUMNS, FIRST_SEEN)
