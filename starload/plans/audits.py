"""Data-quality audits and document reports over the source tables.

These answer "what will the loads drop or mis-key, and why": orphan lines,
repeated natural keys, codes that miss only by case or blanks, header totals
that disagree with their lines, late arrivals, days without a rate. They
read the sources directly (and the calendar where dates matter), so they can
run before a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.operators.concurrency import broadcast_if_small
from starload.functions import add_years, parse_sheet_date
from starload.operators.keys import number_rows
from starload.plans.calendar import daily_rates
from starload.plans.facts import DOCUMENT_TYPES, document_lines, flatten_feed, parse_entries
from starload.plans.reports import WAREHOUSE_TABLES_SQL
from starload.plans.warehouse import Warehouse

SUM = "decimal(38,6)"


def _headers(tables) -> DataFrame:
    parts = [
        tables[h].select(F.lit(t).alias("doc_type"), F.lit(s).alias("sign"), "*")
        for t, h, _, s in DOCUMENT_TYPES
    ]
    return parts[0].unionByName(parts[1])


def orphan_document_rows(tables) -> DataFrame:
    """Lines without a header and headers without lines, per document type."""
    out = None
    for doc_type, h, ln, _ in DOCUMENT_TYPES:
        lines = tables[ln].groupBy("DocEntry").agg(F.count(F.lit(1)).alias("lines"))
        heads = tables[h].select("DocEntry").distinct()
        no_header = lines.join(heads, "DocEntry", "left_anti").select(
            F.lit(doc_type).alias("doc_type"), F.lit("line_without_header").alias("kind"), "DocEntry", "lines"
        )
        no_lines = heads.join(lines.select("DocEntry"), "DocEntry", "left_anti").select(
            F.lit(doc_type).alias("doc_type"), F.lit("header_without_lines").alias("kind"), "DocEntry",
            F.lit(0).cast("bigint").alias("lines"),
        )
        part = no_header.unionByName(no_lines)
        out = part if out is None else out.unionByName(part)
    return out


ORPHAN_DOCUMENT_ROWS_SQL = """
SELECT 'invoice' AS doc_type, 'line_without_header' AS kind, DocEntry, count(*) AS lines FROM invoice_lines
WHERE DocEntry NOT IN (SELECT DocEntry FROM invoices) GROUP BY DocEntry
UNION ALL
SELECT 'invoice', 'header_without_lines', DocEntry, 0 FROM (SELECT DISTINCT DocEntry FROM invoices) h
WHERE DocEntry NOT IN (SELECT DocEntry FROM invoice_lines)
UNION ALL
SELECT 'credit_note', 'line_without_header', DocEntry, count(*) FROM credit_note_lines
WHERE DocEntry NOT IN (SELECT DocEntry FROM credit_notes) GROUP BY DocEntry
UNION ALL
SELECT 'credit_note', 'header_without_lines', DocEntry, 0 FROM (SELECT DISTINCT DocEntry FROM credit_notes) h
WHERE DocEntry NOT IN (SELECT DocEntry FROM credit_note_lines)
"""


def document_lines_sorted(tables) -> DataFrame:
    """Signed document lines in document-number order with their position.

    ``position`` is 1 + the number of rows with a smaller ``DocEntry``: a
    distributed rank over per-entry counts (one row per document number),
    then a join back, instead of a global window over every line.
    """
    lines = document_lines(tables).select(
        "doc_type", "DocEntry", "LineNum", "DocDate", "CardCode", "SlpCode", "ItemCode",
        (F.col("Quantity") * F.col("sign")).cast("decimal(19,6)").alias("quantity"),
        F.col("Price").alias("price"),
    )
    per_entry = lines.groupBy("DocEntry").agg(F.count(F.lit(1)).alias("_n"))
    ranked = number_rows(per_entry, ["DocEntry"], "_k")
    # position = rows before this entry + 1; cumulative counts need the running
    # sum over entries, computed from a per-range prefix (see cumulative_before).
    before = cumulative_before(ranked, "_k", "_n")
    return lines.join(before.select("DocEntry", "position"), "DocEntry").select(
        "position", "doc_type", "DocEntry", "LineNum", "DocDate", "CardCode", "SlpCode", "ItemCode", "quantity", "price"
    ).orderBy("position", "doc_type", "LineNum")


def cumulative_before(ranked: DataFrame, rank_col: str, count_col: str, block: int = 4096) -> DataFrame:
    """Add ``position`` = 1 + sum of ``count_col`` over rows of lower rank.

    Ranks are cut into blocks; block totals (one row per block) give each
    block's starting offset, and a window partitioned by block adds the
    running sum inside it. No window spans all rows.
    """
    blk = F.floor((F.col(rank_col) - 1) / block)
    with_blk = ranked.withColumn("_blk", blk)
    totals = with_blk.groupBy("_blk").agg(F.sum(count_col).alias("_bt"))
    starts = totals.withColumn(
        "_bs", F.coalesce(F.sum("_bt").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_blk", "_bs")
    w = Window.partitionBy("_blk").orderBy(rank_col).rowsBetween(Window.unboundedPreceding, -1)
    inner = F.coalesce(F.sum(count_col).over(w), F.lit(0))
    return with_blk.join(broadcast_if_small(starts), "_blk").withColumn(
        "position", (F.col("_bs") + inner + F.lit(1)).cast("bigint")
    ).drop("_blk", "_bs")


DOCUMENT_LINES_SORTED_SQL = WAREHOUSE_TABLES_SQL + """
SELECT CAST(rank() OVER (ORDER BY DocEntry) AS BIGINT) AS position, doc_type, DocEntry, LineNum, DocDate, CardCode, SlpCode, ItemCode,
       CAST(sign * Quantity AS DECIMAL(19,6)) AS quantity, Price AS price
FROM doc_lines
"""


def reconcile_document_totals(tables) -> DataFrame:
    """Each document's dollar total against the sum of its lines' quantity x price."""
    out = None
    for doc_type, h, ln, _ in DOCUMENT_TYPES:
        sums = tables[ln].groupBy("DocEntry").agg(
            F.sum(F.col("Quantity") * F.col("Price")).cast(SUM).alias("lines_usd")
        )
        part = tables[h].select("DocEntry", F.col("DocTotalFC").alias("header_usd")).join(sums, "DocEntry").select(
            F.lit(doc_type).alias("doc_type"), "DocEntry", "lines_usd", "header_usd",
            (F.col("header_usd") - F.col("lines_usd")).cast(SUM).alias("difference"),
            F.when(F.col("lines_usd") != 0, F.col("header_usd").cast("double") / F.col("lines_usd").cast("double")).alias("ratio"),
        )
        out = part if out is None else out.unionByName(part)
    return out


RECONCILE_DOCUMENT_TOTALS_SQL = """
WITH s AS (
  SELECT 'invoice' AS doc_type, DocEntry, CAST(sum(Quantity * Price) AS DECIMAL(38,6)) AS lines_usd FROM invoice_lines GROUP BY DocEntry
  UNION ALL
  SELECT 'credit_note', DocEntry, CAST(sum(Quantity * Price) AS DECIMAL(38,6)) FROM credit_note_lines GROUP BY DocEntry
), h AS (
  SELECT 'invoice' AS doc_type, DocEntry, DocTotalFC FROM invoices UNION ALL SELECT 'credit_note', DocEntry, DocTotalFC FROM credit_notes
)
SELECT h.doc_type, h.DocEntry, s.lines_usd, h.DocTotalFC AS header_usd, CAST(h.DocTotalFC - s.lines_usd AS DECIMAL(38,6)) AS difference,
       CASE WHEN s.lines_usd <> 0 THEN CAST(h.DocTotalFC AS DOUBLE) / CAST(s.lines_usd AS DOUBLE) END AS ratio
FROM h JOIN s ON h.doc_type = s.doc_type AND h.DocEntry = s.DocEntry
"""


def late_document_arrivals(tables, min_days: int = 3) -> DataFrame:
    """Documents that reached the source ``min_days`` or more days after their date."""
    return late_documents(_headers(tables), min_days)


def late_documents(headers: DataFrame, min_days: int = 3) -> DataFrame:
    days = F.datediff(F.to_date("CreateTs"), F.col("DocDate")).cast("int")
    return headers.select(
        "doc_type", "DocEntry", "DocDate", "CreateTs", days.alias("days_late"),
        F.trunc("DocDate", "month").alias("month"),
    ).where(F.col("days_late") >= min_days)


LATE_DOCUMENT_ARRIVALS_SQL = """
WITH h AS (SELECT 'invoice' AS doc_type, DocEntry, DocDate, CreateTs FROM invoices UNION ALL SELECT 'credit_note', DocEntry, DocDate, CreateTs FROM credit_notes)
SELECT doc_type, DocEntry, DocDate, CreateTs, CAST(date_diff('day', DocDate, CAST(CreateTs AS DATE)) AS INTEGER) AS days_late,
       CAST(date_trunc('month', DocDate) AS DATE) AS month
FROM h WHERE date_diff('day', DocDate, CAST(CreateTs AS DATE)) >= 3
"""


def payment_terms_by_customer(tables) -> DataFrame:
    """Average and longest payment terms on each partner's invoices."""
    inv = tables["invoices"]
    terms = F.datediff("DocDueDate", "DocDate")
    return inv.groupBy("CardCode").agg(
        F.count(F.lit(1)).alias("documents"),
        F.avg(terms.cast("double")).alias("avg_terms"),
        F.max(terms).cast("int").alias("max_terms"),
        F.count(F.when(terms > 30, 1)).alias("due_30_plus"),
        F.sum("DocTotalFC").cast(SUM).alias("usd"),
    )


PAYMENT_TERMS_BY_CUSTOMER_SQL = """
SELECT CardCode, count(*) AS documents, avg(CAST(date_diff('day', DocDate, DocDueDate) AS DOUBLE)) AS avg_terms,
       CAST(max(date_diff('day', DocDate, DocDueDate)) AS INTEGER) AS max_terms,
       count(CASE WHEN date_diff('day', DocDate, DocDueDate) > 30 THEN 1 END) AS due_30_plus,
       CAST(sum(DocTotalFC) AS DECIMAL(38,6)) AS usd
FROM invoices GROUP BY CardCode
"""


def invoice_basket_stats(tables) -> DataFrame:
    """Invoices per month with lines per invoice and dollar value per invoice."""
    per_doc = tables["invoice_lines"].groupBy("DocEntry").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum(F.col("Quantity") * F.col("Price")).cast(SUM).alias("_value")
    )
    docs = tables["invoices"].select("DocEntry", "DocDate").join(per_doc, "DocEntry")
    return docs.groupBy(F.year("DocDate").alias("year"), F.month("DocDate").alias("month")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("_lines").cast("bigint").alias("lines"),
        (F.sum("_lines") / F.count(F.lit(1))).cast("double").alias("avg_lines"),
        F.avg(F.col("_value").cast("double")).alias("avg_value"),
        F.max("_value").alias("max_value"),
    )


INVOICE_BASKET_STATS_SQL = """
WITH d AS (SELECT DocEntry, count(*) AS n, CAST(sum(Quantity * Price) AS DECIMAL(38,6)) AS v FROM invoice_lines GROUP BY DocEntry)
SELECT CAST(year(h.DocDate) AS INTEGER) AS year, CAST(month(h.DocDate) AS INTEGER) AS month, count(*) AS invoices,
       CAST(sum(d.n) AS BIGINT) AS lines, CAST(sum(d.n) AS DOUBLE) / count(*) AS avg_lines,
       avg(CAST(d.v AS DOUBLE)) AS avg_value, max(d.v) AS max_value
FROM invoices h JOIN d ON h.DocEntry = d.DocEntry GROUP BY 1, 2
"""


def sales_by_warehouse(tables) -> DataFrame:
    """Net units and dollars per warehouse and year, from document lines."""
    lines = document_lines(tables)
    q = F.col("Quantity") * F.col("sign")
    return lines.groupBy("WhsCode", F.year("DocDate").alias("year")).agg(
        F.coalesce(F.sum(q), F.lit(0)).cast(SUM).alias("units"),
        F.coalesce(F.sum(q * F.col("Price")), F.lit(0)).cast(SUM).alias("usd"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("ItemCode").alias("items"),
    )


SALES_BY_WAREHOUSE_SQL = WAREHOUSE_TABLES_SQL + """
SELECT WhsCode, CAST(year(DocDate) AS INTEGER) AS year, CAST(coalesce(sum(sign * Quantity), 0) AS DECIMAL(38,6)) AS units,
       CAST(coalesce(sum(sign * Quantity * Price), 0) AS DECIMAL(38,6)) AS usd, count(*) AS lines, count(DISTINCT ItemCode) AS items
FROM doc_lines GROUP BY 1, 2
"""


def rate_coverage_gaps(tables, time_dim: DataFrame) -> DataFrame:
    """Document days without a calendar row, with the documents and dollars they lose.

    The day range is generated from the earliest and latest document date
    (bounded by the calendar span, not by the data volume).
    """
    heads = _headers(tables)
    bounds = heads.agg(F.min("DocDate").alias("lo"), F.max("DocDate").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    covered = time_dim.select("date").distinct()
    gaps = days.join(broadcast_if_small(covered), "date", "left_anti")
    head_counts = heads.groupBy(F.col("DocDate").alias("date")).agg(F.count(F.lit(1)).alias("headers"))
    lines = document_lines(tables)
    line_counts = lines.groupBy(F.col("DocDate").alias("date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("sign") * F.col("Quantity") * F.col("Price")).alias("_usd"),
    )
    return (
        gaps.join(head_counts, "date", "left").join(line_counts, "date", "left")
        .select(
            "date",
            F.coalesce("headers", F.lit(0)).cast("bigint").alias("headers"),
            F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce(F.col("_usd"), F.lit(0)).cast(SUM).alias("usd"),
        )
    )


RATE_COVERAGE_GAPS_SQL = WAREHOUSE_TABLES_SQL + """
, h AS (SELECT DocDate FROM invoices UNION ALL SELECT DocDate FROM credit_notes),
days AS (SELECT CAST(d AS DATE) AS date FROM (SELECT unnest(generate_series(min(DocDate), max(DocDate), INTERVAL 1 DAY)) AS d FROM h) x),
gaps AS (SELECT date FROM days WHERE date NOT IN (SELECT date FROM dim_time)),
hc AS (SELECT DocDate AS date, count(*) AS headers FROM h GROUP BY 1),
lc AS (SELECT DocDate AS date, count(*) AS lines, sum(sign * Quantity * Price) AS usd FROM doc_lines GROUP BY 1)
SELECT g.date, CAST(coalesce(hc.headers, 0) AS BIGINT) AS headers, CAST(coalesce(lc.lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(lc.usd, 0) AS DECIMAL(38,6)) AS usd
FROM gaps g LEFT JOIN hc ON g.date = hc.date LEFT JOIN lc ON g.date = lc.date
"""


def sales_lost_by_reason(wh: Warehouse) -> DataFrame:
    """Dollars and lines of document lines the fact load rejects, per reason and year."""
    rej = wh.lines.where(F.col("reason").isNotNull())
    return rej.groupBy("reason", F.year("DocDate").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.col("sign") * F.col("Quantity") * F.col("Price")), F.lit(0)).cast(SUM).alias("usd"),
        F.countDistinct("CardCode").alias("customers"),
    )


SALES_LOST_BY_REASON_SQL = WAREHOUSE_TABLES_SQL + """
SELECT reason, CAST(year(DocDate) AS INTEGER) AS year, count(*) AS lines,
       CAST(coalesce(sum(sign * Quantity * Price), 0) AS DECIMAL(38,6)) AS usd, count(DISTINCT CardCode) AS customers
FROM doc_keyed WHERE reason IS NOT NULL GROUP BY 1, 2
"""


def sales_with_carried_forward_rate(wh: Warehouse) -> DataFrame:
    """Lines lost only for lack of a rate, converted at the latest earlier rate.

    An as-of join without a range join: the calendar dates and the missing
    document dates are stacked, and a running ``last`` over date order
    carries the latest calendar date forward. Both sides are one row per
    date (bounded by the calendar span), so the window is over days, not
    lines; the lines then join back on their date.
    """
    lost = wh.lines.where(F.col("reason") == "no_time")
    rates = daily_rates(wh.time).select(F.col("date"), F.col("tipoCambio").alias("rate"))
    wanted = lost.select(F.col("DocDate").alias("date")).distinct()
    stacked = rates.select("date", F.col("date").alias("_rate_date"), "rate").unionByName(
        wanted.select("date", F.lit(None).cast("date").alias("_rate_date"), F.lit(None).cast("decimal(19,6)").alias("rate"))
    )
    w = Window.orderBy("date", F.col("_rate_date").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    carried = stacked.withColumn("rate_date", F.last("_rate_date", ignorenulls=True).over(w)).withColumn(
        "carried_rate", F.last("rate", ignorenulls=True).over(w)
    ).where(F.col("_rate_date").isNull() & F.col("rate_date").isNotNull())
    asof = carried.select(F.col("date").alias("DocDate"), "rate_date", F.col("carried_rate").alias("rate"))
    usd = (F.col("sign") * F.col("Quantity") * F.col("Price")).cast("decimal(28,6)")
    return lost.join(broadcast_if_small(asof), "DocDate").select(
        "doc_type", "DocEntry", "LineNum", "DocDate", "rate_date", "rate",
        usd.alias("usd"), (usd * F.col("rate")).cast("decimal(28,6)").alias("crc"),
    )


SALES_WITH_CARRIED_FORWARD_RATE_SQL = WAREHOUSE_TABLES_SQL + """
, lost AS (SELECT * FROM doc_keyed WHERE reason = 'no_time'),
carry AS (SELECT l.DocDate, max(t.date) AS rate_date FROM (SELECT DISTINCT DocDate FROM lost) l JOIN time_keys t ON t.date < l.DocDate GROUP BY l.DocDate)
SELECT l.doc_type, l.DocEntry, l.LineNum, l.DocDate, a.rate_date, t.tipoCambio AS rate,
       CAST(l.sign * l.Quantity * l.Price AS DECIMAL(28,6)) AS usd,
       CAST(CAST(l.sign * l.Quantity * l.Price AS DECIMAL(28,6)) * t.tipoCambio AS DECIMAL(28,6)) AS crc
FROM lost l JOIN carry a ON l.DocDate = a.DocDate JOIN time_keys t ON t.date = a.rate_date
"""


def shift_document_dates(tables, years: int = 4) -> DataFrame:
    """Invoice and credit-note headers with both dates moved ``years`` years."""
    heads = _headers(tables)
    return heads.select(
        "doc_type", "DocEntry",
        add_years("DocDate", years).alias("DocDate"),
        add_years("DocDueDate", years).alias("DocDueDate"),
    )


SHIFT_DOCUMENT_DATES_SQL = """
WITH h AS (SELECT 'invoice' AS doc_type, DocEntry, DocDate, DocDueDate FROM invoices UNION ALL SELECT 'credit_note', DocEntry, DocDate, DocDueDate FROM credit_notes)
SELECT doc_type, DocEntry, CAST(DocDate + INTERVAL 4 YEAR AS DATE) AS DocDate, CAST(DocDueDate + INTERVAL 4 YEAR AS DATE) AS DocDueDate FROM h
"""


def duplicate_natural_keys(tables) -> DataFrame:
    """Natural keys that occur more than once where the loads expect one row per key.

    ``distinct_rows`` counts different whole rows among the repeats (1 means
    exact copies); whole rows are compared as structs of all their columns.
    """
    sheet = tables["rate_sheet"].where(F.col("sheet") == "Sheet1")
    sheet_date = parse_sheet_date(F.col("Fecha"))
    entries = tables["monthly_feed"]
    sources = [
        ("rate_sheet", sheet.where(sheet_date.isNotNull()), F.date_format(sheet_date, "yyyy-MM-dd")),
        ("warehouse_stock", tables["warehouse_stock"], F.concat_ws("|", F.col("ItemCode"), F.col("WhsCode"))),
        ("invoice_lines", tables["invoice_lines"], F.concat_ws("|", F.col("DocEntry").cast("string"), F.col("LineNum").cast("string"))),
        ("credit_note_lines", tables["credit_note_lines"], F.concat_ws("|", F.col("DocEntry").cast("string"), F.col("LineNum").cast("string"))),
        ("monthly_feed", entries.where(F.col("anio").isNotNull() & F.col("mes").isNotNull()),
         F.concat_ws("|", F.trim("feed_file"), F.trim("anio"), F.trim("mes"))),
    ]
    out = None
    for name, df, key in sources:
        whole = F.struct(*[F.col(c) for c in df.columns])
        part = (
            df.select(key.alias("key_value"), whole.alias("_row"))
            .where(F.col("key_value").isNotNull())
            .groupBy("key_value").agg(F.count(F.lit(1)).alias("occurrences"), F.countDistinct("_row").alias("distinct_rows"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(name).alias("source"), "key_value", "occurrences", "distinct_rows")
        )
        out = part if out is None else out.unionByName(part)
    return out


def case_mismatched_codes(tables) -> DataFrame:
    """Codes that miss their master row only by letter case or surrounding blanks.

    Rows are counted per code first. A counted code then meets all master codes
    that fold to the same text in one inner join, which also tells whether it
    is one of them. An anti join would be moved below the count by the
    optimizer and would then read every row.
    """
    items = tables["articles"].select(F.col("ItemCode").alias("master"))
    zones = tables["zones"].select(F.col("Code").alias("master"))
    feed = flatten_feed(tables["monthly_feed"]).select(F.col("item").alias("code"))
    checks = [
        ("invoice_lines", tables["invoice_lines"].select(F.col("ItemCode").alias("code")), items),
        ("credit_note_lines", tables["credit_note_lines"].select(F.col("ItemCode").alias("code")), items),
        ("monthly_feed", feed, items),
        ("partners", tables["partners"].select(F.col("U_Zona").alias("code")), zones),
    ]
    out = None
    for source, codes, masters in checks:
        counted = codes.where(F.col("code").isNotNull()).groupBy("code").agg(F.count(F.lit(1)).alias("rows"))
        folded = masters.groupBy(F.upper(F.trim("master")).alias("_fold")).agg(F.collect_set("master").alias("_masters"))
        part = counted.join(folded, F.upper(F.trim("code")) == F.col("_fold")).where(~F.array_contains("_masters", F.col("code"))).select(
            F.lit(source).alias("source"), "code", F.array_min("_masters").alias("matched_code"), "rows"
        )
        out = part if out is None else out.unionByName(part)
    return out


CASE_MISMATCHED_CODES_SQL = """
WITH items AS (SELECT ItemCode AS master FROM articles), zs AS (SELECT Code AS master FROM zones),
feed AS (SELECT unnest(ventas).item AS code FROM monthly_feed),
checks AS (
  SELECT 'invoice_lines' AS source, ItemCode AS code, 'i' AS m FROM invoice_lines
  UNION ALL SELECT 'credit_note_lines', ItemCode, 'i' FROM credit_note_lines
  UNION ALL SELECT 'monthly_feed', code, 'i' FROM feed
  UNION ALL SELECT 'partners', U_Zona, 'z' FROM partners
),
counted AS (SELECT source, code, m, count(*) AS rows FROM checks WHERE code IS NOT NULL GROUP BY 1, 2, 3),
masters AS (SELECT 'i' AS m, master FROM items UNION ALL SELECT 'z', master FROM zs)
SELECT c.source, c.code, min(ms.master) AS matched_code, c.rows
FROM counted c JOIN masters ms ON ms.m = c.m AND upper(trim(ms.master)) = upper(trim(c.code))
WHERE NOT EXISTS (SELECT 1 FROM masters x WHERE x.m = c.m AND x.master = c.code)
GROUP BY c.source, c.code, c.rows
"""


def unknown_feed_items(tables) -> DataFrame:
    """Monthly-feed items missing from the article catalogue, with first price seen."""
    from starload.plans.facts import unknown_items

    parsed = parse_entries(flatten_feed(tables["monthly_feed"]))
    return unknown_items(parsed, tables["articles"].select(F.col("ItemCode").alias("code")))


DUPLICATE_NATURAL_KEYS_SQL = WAREHOUSE_TABLES_SQL + """
, k AS (
  SELECT 'rate_sheet' AS source, strftime(p.date, '%Y-%m-%d') AS key_value, to_json(r) AS whole
  FROM (SELECT *, (workbook, sheet, row_no, Fecha, TipoCambio_USD_CRC) AS r FROM rate_sheet WHERE sheet = 'Sheet1') s
  JOIN rate_rows p ON p.workbook = s.workbook AND p.row_no = s.row_no
  WHERE p.date IS NOT NULL
  UNION ALL
  SELECT 'warehouse_stock', concat_ws('|', ItemCode, WhsCode), to_json((ItemCode, WhsCode, AvgPrice, OnHand)) FROM warehouse_stock
  UNION ALL
  SELECT 'invoice_lines', concat_ws('|', CAST(DocEntry AS VARCHAR), CAST(LineNum AS VARCHAR)),
         to_json((DocEntry, LineNum, ItemCode, Quantity, Price, LineTotal, WhsCode)) FROM invoice_lines
  UNION ALL
  SELECT 'credit_note_lines', concat_ws('|', CAST(DocEntry AS VARCHAR), CAST(LineNum AS VARCHAR)),
         to_json((DocEntry, LineNum, ItemCode, Quantity, Price, LineTotal, WhsCode)) FROM credit_note_lines
  UNION ALL
  SELECT 'monthly_feed', trim(feed_file) || '|' || trim(anio) || '|' || trim(mes), to_json((feed_file, period_pos, anio, mes, ventas))
  FROM monthly_feed WHERE anio IS NOT NULL AND mes IS NOT NULL
)
SELECT source, key_value, count(*) AS occurrences, count(DISTINCT whole) AS distinct_rows
FROM k WHERE key_value IS NOT NULL GROUP BY source, key_value HAVING count(*) > 1
"""


UNKNOWN_FEED_ITEMS_SQL = WAREHOUSE_TABLES_SQL + """
SELECT item, first_file, first_period_pos, first_sale_pos, first_price, entries FROM feed_unknown
"""
