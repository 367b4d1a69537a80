"""Sales facts: signed document lines and monthly feed entries.

Document facts come from invoice and credit-note lines joined to their
headers (the only join that shuffles both sides), then keyed to the four
dimensions. Monthly facts come from the flattened feed, booked to the
placeholder customer and salesperson at the rate of the month's first
calendar day. Rows that cannot become facts are kept with a reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions import first_missing, line_usd, month_start, parse_plain_decimal, round_cents, to_colones
from starload.operators.concurrency import broadcast_if_small, run_concurrently, tasks_for
from starload.operators.keys import key_map
from starload.plans.calendar import daily_rates, month_rate_table
from starload.plans.dimensions import (
    add_inferred_products,
    ensure_placeholder_customer,
    ensure_placeholder_salesperson,
)
from starload.schemas import FACT_COLUMNS, MONEY

DOCUMENT_TYPES = (
    ("invoice", "invoices", "invoice_lines", 1),
    ("credit_note", "credit_notes", "credit_note_lines", -1),
)

LINE_COLUMNS = [
    "doc_type", "sign", "DocEntry", "LineNum", "DocDate", "CreateTs", "CardCode", "SlpCode",
    "ItemCode", "WhsCode", "Quantity", "Price",
]


def joined_lines(headers: DataFrame, lines: DataFrame, doc_type: str, sign: int) -> DataFrame:
    """Lines inner-joined to their header by ``DocEntry``, with type and sign.

    Lines without a header and headers without lines give nothing; repeated
    line rows stay repeated.
    """
    h = headers.select("DocEntry", "DocDate", "CreateTs", "CardCode", "SlpCode")
    ln = lines.select("DocEntry", "LineNum", "ItemCode", "WhsCode", "Quantity", "Price")
    return ln.join(h, "DocEntry", "inner").select(
        F.lit(doc_type).alias("doc_type"), F.lit(sign).alias("sign"),
        *[c for c in LINE_COLUMNS if c not in ("doc_type", "sign")],
    )


def document_lines(tables) -> DataFrame:
    """Invoice and credit-note lines with their headers, stacked (union all)."""
    parts = [joined_lines(tables[h], tables[ln], t, s) for t, h, ln, s in DOCUMENT_TYPES]
    return parts[0].unionByName(parts[1])


@dataclass
class KeyMaps:
    """Natural key to surrogate key maps of the four dimensions."""

    customer: DataFrame
    product: DataFrame
    salesperson: DataFrame
    time: DataFrame

    @classmethod
    def of(cls, time: DataFrame, customer: DataFrame, product: DataFrame, salesperson: DataFrame) -> "KeyMaps":
        return cls(
            customer=key_map(customer, "cardCode", "idCustomer", alias="CardCode"),
            product=key_map(product, "itemCode", "idProduct", alias="ItemCode"),
            salesperson=key_map(salesperson, "slpCode", "idSalesPerson", alias="SlpCode"),
            time=daily_rates(time).withColumnRenamed("date", "DocDate"),
        )


def _reason() -> F.Column:
    return first_missing([
        (F.col("idCustomer").isNull(), "no_customer"),
        (F.col("idProduct").isNull(), "no_product"),
        (F.col("idSalesPerson").isNull(), "no_salesperson"),
        (F.col("idTime").isNull(), "no_time"),
    ])


def lookup_document_keys(lines: DataFrame, keys: KeyMaps) -> DataFrame:
    """Attach the four surrogate keys and the day's rate to joined lines; a miss gives NULL.

    Each key map has one row per natural key, so no lookup fans out. The
    calendar and salesperson maps are bounded in size (days of the rate
    sheets, the sales staff) and broadcast after a row-count check; customer
    and product maps grow with the business and are left to the planner and
    adaptive execution, which broadcast them from measured sizes or split
    skewed partitions of a sort-merge join (one customer or item can carry a
    large share of lines).
    """
    return (
        lines.join(keys.customer, "CardCode", "left")
        .join(keys.product, "ItemCode", "left")
        .join(broadcast_if_small(keys.salesperson), "SlpCode", "left")
        .join(broadcast_if_small(keys.time), "DocDate", "left")
        .withColumn("reason", _reason())
    )


def keyed_document_lines(tables, keys: KeyMaps) -> DataFrame:
    """Document lines with their keys, looking up header attributes on headers.

    Customer, salesperson and date belong to the header, so those three keys
    are attached to the headers (several times fewer rows than lines) before
    the header-line join; only the product key is looked up per line. The
    result equals :func:`lookup_document_keys` over :func:`document_lines`.
    Documents are dealt to as many tasks as their lines need, so what a task
    sorts, and what a report then sums up in it, does not grow with the tables.
    """
    heads, lines = None, None
    for doc_type, h, ln, sign in DOCUMENT_TYPES:
        hd = tables[h].select(
            F.lit(doc_type).alias("doc_type"), F.lit(sign).alias("sign"),
            "DocEntry", "DocDate", "CreateTs", "CardCode", "SlpCode",
        )
        li = tables[ln].select(
            F.lit(doc_type).alias("doc_type"), "DocEntry", "LineNum", "ItemCode", "WhsCode", "Quantity", "Price"
        )
        heads = hd if heads is None else heads.unionByName(hd)
        lines = li if lines is None else lines.unionByName(li)
    keyed_heads = (
        heads.join(keys.customer, "CardCode", "left")
        .join(broadcast_if_small(keys.salesperson), "SlpCode", "left")
        .join(broadcast_if_small(keys.time), "DocDate", "left")
    )
    document = ["doc_type", "DocEntry"]
    tasks = tasks_for(lines)
    joined = lines.repartition(tasks, *document).join(keyed_heads.repartition(tasks, *document), document, "inner")
    return joined.join(keys.product, "ItemCode", "left").withColumn("reason", _reason())


def document_fact_rows(looked_up: DataFrame) -> DataFrame:
    """Facts of looked-up lines with every key found, with their origin columns."""
    quantity = (F.col("Quantity") * F.col("sign")).cast(MONEY)
    usd = line_usd(quantity, F.col("Price"))
    return looked_up.where(F.col("reason").isNull()).select(
        "idTime", "idCustomer", "idProduct", "idSalesPerson",
        quantity.alias("quantity"),
        F.col("Price").alias("price"),
        to_colones(usd, F.col("tipoCambio")).alias("docTotal"),
        usd.alias("doctTotalFC"),
        F.lit("documents").alias("feed"),
        "doc_type", "DocEntry", "LineNum", "DocDate", "CreateTs",
    )


def document_rejects(looked_up: DataFrame) -> DataFrame:
    """Rejected lines in the common reject shape."""
    return looked_up.where(F.col("reason").isNotNull()).select(
        F.lit("documents").alias("feed"),
        F.concat_ws(":", F.col("doc_type"), F.col("DocEntry").cast("string"), F.col("LineNum").cast("string")).alias("ref"),
        "reason",
    )


def fact_columns(df: DataFrame) -> DataFrame:
    """Project fact rows onto the ``FACT_Sales`` columns."""
    return df.select(*FACT_COLUMNS)


# ---------------------------------------------------------------------------
# Monthly feed


def flatten_feed(feed: DataFrame) -> DataFrame:
    """One row per sale entry of each period: ``feed_file, period_pos,
    sale_pos, anio, mes, item, cantidad, precio``. NULL or empty ``ventas``
    give no row (``posexplode``, not its outer form)."""
    return feed.select(
        "feed_file", "period_pos", "anio", "mes", F.posexplode("ventas").alias("sale_pos", "sale")
    ).select(
        "feed_file", "period_pos", F.col("sale_pos").cast("int").alias("sale_pos"), "anio", "mes",
        F.col("sale.item").alias("item"), F.col("sale.cantidad").alias("cantidad"),
        F.col("sale.precio").alias("precio"),
    )


def parse_entries(entries: DataFrame) -> DataFrame:
    """Parse flat entries: quantity, price, month; ``valid`` when all parse.

    An entry is invalid when its item is missing, its quantity or price is
    not a plain number, or its year and month do not name a month.
    """
    qty = parse_plain_decimal(F.col("cantidad"))
    price = parse_plain_decimal(F.col("precio"))
    month = month_start(F.col("anio"), F.col("mes"))
    parsed = entries.select(
        "feed_file", "period_pos", "sale_pos", "item",
        qty.alias("qty"), price.alias("unit_price"), month.alias("month"),
    )
    valid = F.col("item").isNotNull() & F.col("qty").isNotNull() & F.col("unit_price").isNotNull() & F.col("month").isNotNull()
    return parsed.withColumn("valid", valid)


def first_seen_items(valid_entries: DataFrame) -> DataFrame:
    """Per item, its first valid entry in (file, period, position) order.

    ``first_price`` is that entry's price rounded to cents; ``entries``
    counts the item's valid entries. Partial aggregation keeps one row per
    item and task before the shuffle, so a hot item costs no more than a
    rare one.
    """
    order = F.struct("feed_file", "period_pos", "sale_pos")
    first = F.min_by(F.struct("feed_file", "period_pos", "sale_pos", "unit_price"), order)
    return valid_entries.groupBy("item").agg(first.alias("_f"), F.count(F.lit(1)).alias("entries")).select(
        "item",
        F.col("_f.feed_file").alias("first_file"),
        F.col("_f.period_pos").alias("first_period_pos"),
        F.col("_f.sale_pos").alias("first_sale_pos"),
        round_cents(F.col("_f.unit_price")).alias("first_price"),
        "entries",
    )


def unknown_items(parsed: DataFrame, catalogue_codes: DataFrame) -> DataFrame:
    """Items of valid entries that match no code of the catalogue exactly."""
    known = catalogue_codes.select(F.col("code").alias("item")).distinct()
    # One row per item reaches the anti join, so a hot item is not dealt to one task.
    return first_seen_items(parsed.where("valid")).join(known, "item", "left_anti")


@dataclass
class MonthlyLoad:
    customer: DataFrame
    salesperson: DataFrame
    product: DataFrame
    added_products: DataFrame
    facts: DataFrame
    rejects: DataFrame
    entries: DataFrame


def monthly_facts(
    entries: DataFrame, time: DataFrame, customer: DataFrame, product: DataFrame, salesperson: DataFrame
) -> MonthlyLoad:
    """Load flat feed entries as facts, extending the dimensions as needed.

    * placeholders: the customer and salesperson the facts are booked to are
      added when missing;
    * unknown items of valid entries become products priced at their first
      valid entry, also when their month has no rate;
    * each valid entry takes the calendar row of its month's first day; a
      month without one is skipped (``no_month``), a row without a rate is
      rejected (``no_rate``), an unparsable entry is rejected (``invalid``);
    * quantity is truncated toward zero, amounts use the full quantity.
    """
    parsed = parse_entries(entries)
    codes = product.select(F.col("itemCode").alias("code"))
    first_seen = unknown_items(parsed, codes)

    # The three dimension extensions are independent jobs; run them side by side.
    (customer, placeholder_customer), (salesperson, placeholder_salesperson), (product, added) = run_concurrently(
        lambda: ensure_placeholder_customer(customer),
        lambda: ensure_placeholder_salesperson(salesperson),
        lambda: add_inferred_products(product, first_seen),
    )

    months = month_rate_table(time).select(
        F.make_date("year", "numberMonth", F.lit(1)).alias("month"), "idTime", "tipoCambio"
    )
    products = key_map(product, "itemCode", "idProduct", alias="item")
    valid = parsed.where("valid")
    # A feed file is small for the entries in it, so the planner would broadcast them all to every task.
    keyed = (
        valid.join(products.hint("merge"), "item", "left")
        .join(broadcast_if_small(months), "month", "left")
        .withColumn(
            "reason",
            first_missing([
                (F.col("idTime").isNull(), "no_month"),
                (F.col("tipoCambio").isNull(), "no_rate"),
            ]),
        )
    )
    usd = line_usd(F.col("qty"), F.col("unit_price"))
    facts = keyed.where(F.col("reason").isNull()).select(
        "idTime",
        F.lit(placeholder_customer).cast("bigint").alias("idCustomer"),
        "idProduct",
        F.lit(placeholder_salesperson).cast("bigint").alias("idSalesPerson"),
        F.col("qty").cast("bigint").cast(MONEY).alias("quantity"),
        F.col("unit_price").alias("price"),
        to_colones(usd, F.col("tipoCambio")).alias("docTotal"),
        usd.alias("doctTotalFC"),
        F.lit("monthly").alias("feed"),
        "feed_file", "period_pos", "sale_pos", "month",
    )
    ref = F.concat_ws(":", F.col("feed_file"), F.col("period_pos").cast("string"), F.col("sale_pos").cast("string"))
    rejects = (
        parsed.where(~F.col("valid")).select(F.lit("monthly").alias("feed"), ref.alias("ref"), F.lit("invalid").alias("reason"))
        .unionByName(keyed.where(F.col("reason").isNotNull()).select(F.lit("monthly").alias("feed"), ref.alias("ref"), "reason"))
    )
    return MonthlyLoad(customer, salesperson, product, added, facts, rejects, parsed)
