"""Readers: declared schemas, JSON feed documents and rate workbooks."""

import os
import tempfile

import pytest
from fixture_tables import tables
from pyspark.sql import functions as F
from xlsx import workbook

from starload.sources.feeds import flatten_periods, parse_documents, periods_to_documents, read_monthly_feed
from starload.sources.tables import SchemaMismatch, SourceTables, conform, read_table
from starload.schemas import SOURCE_SCHEMAS
from starload.plans.calendar import load_dated_rates
from starload.sinks.store import TableStore
from starload.sources.workbooks import read_rate_workbooks, read_typed_rate_cells


def test_source_tables_conform(spark, data_dir):
    t = SourceTables(spark, os.path.join(data_dir, "sf0.001"))
    for name, schema in SOURCE_SCHEMAS.items():
        assert t[name].schema == schema, name


def test_conform_names_missing_and_mistyped_columns(spark):
    df = spark.createDataFrame([("x", "1")], "Code string, Extra string")
    with pytest.raises(SchemaMismatch, match="Name"):
        conform(df, SOURCE_SCHEMAS["zones"], "zones")
    df = spark.createDataFrame([(1, "x")], "Code int, Name string")
    with pytest.raises(SchemaMismatch, match="Code"):
        conform(df, SOURCE_SCHEMAS["zones"], "zones")


def test_feed_documents_round_trip(spark):
    periods = tables(spark)["monthly_feed"]
    back = parse_documents(periods_to_documents(periods))
    assert back.exceptAll(periods).count() == 0 and periods.exceptAll(back).count() == 0


def test_feed_reader_reads_files_keeps_order_and_types(spark):
    folder = tempfile.mkdtemp()
    # Made-up feed documents; numbers are bare in one and quoted in the other.
    with open(os.path.join(folder, "ventas_2024.json"), "w") as f:
        f.write('[{"anio": 2024, "mes": 3, "ventas": [{"item": "P1", "cantidad": 2.5, "precio": 4},'
                '{"item": "P2", "precio": "5"}]}, {"anio": "2024", "mes": "04", "ventas": null}, {"anio": 2024, "mes": 5, "ventas": []}]')
    with open(os.path.join(folder, "ventas_2025.json"), "w") as f:
        f.write("[]")
    rows = [tuple(r) for r in flatten_periods(read_monthly_feed(spark, folder)).orderBy("feed_file", "period_pos", "sale_pos").collect()]
    assert rows == [
        ("ventas_2024.json", 0, 0, "2024", "3", "P1", "2.5", "4"),
        ("ventas_2024.json", 0, 1, "2024", "3", "P2", None, "5"),
    ]


def test_feed_reader_fails_on_a_malformed_document(spark):
    folder = tempfile.mkdtemp()
    with open(os.path.join(folder, "broken.json"), "w") as f:
        f.write('[{"anio": 2024, "mes": 1, "ventas": [')
    with pytest.raises(Exception, match="(?i)malformed"):
        read_monthly_feed(spark, folder).count()


def _write(folder, name, data):
    with open(os.path.join(folder, name), "wb") as f:
        f.write(data)


def test_workbooks_read_sheet1_only_with_loose_headers(spark):
    folder = tempfile.mkdtemp()
    _write(folder, "a.xlsx", workbook({
        "Notas": [(1, ["Fuente"]), (2, ["registro interno"])],
        "Sheet1": [(1, [" FECHA ", "Otra", "tipocambio_usd_crc "]), (2, ["2024-01-02", "x", "520,50"]), (3, [45293, None, None]), (5, ["1/3/2024", None, "521.1"])],
    }))
    _write(folder, "b.xlsx", workbook({"Sheet1": [(1, ["Fecha", "TipoCambio_USD_CRC"]), (2, ["2024-02-01", "519"])]}, shared=True))
    got = sorted(tuple(r) for r in read_rate_workbooks(spark, folder).collect())
    assert got == [
        ("a.xlsx", 2, "2024-01-02", "520,50"), ("a.xlsx", 3, "45293", None), ("a.xlsx", 5, "1/3/2024", "521.1"),
        ("b.xlsx", 2, "2024-02-01", "519"),
    ]


def test_workbook_without_rate_column_fails_naming_both(spark):
    folder = tempfile.mkdtemp()
    _write(folder, "bad.xlsx", workbook({"Sheet1": [(1, ["Fecha", "Rate"]), (2, ["2024-01-02", "1"])]}))
    with pytest.raises(Exception, match="Fecha.*TipoCambio_USD_CRC"):
        read_rate_workbooks(spark, folder).collect()


def test_read_table_by_name(spark, data_dir):
    df = read_table(spark, os.path.join(data_dir, "sf0.001"), "zones")
    assert df.where(F.col("Code").isNull()).count() == 0


def test_schema_report_statuses_and_failure(spark, data_dir):
    from starload.operators.quality import SchemaValidationError
    from starload.plans.run_reports import validate_source_schemas
    from starload.sources.tables import read_raw_tables

    raw = read_raw_tables(spark, os.path.join(data_dir, "sf0.001"))
    ok = validate_source_schemas(spark, raw)
    assert {r["status"] for r in ok.collect()} == {"ok"}
    raw["zones"] = spark.createDataFrame([(1, "x")], "Code int, Label string")
    report = validate_source_schemas(spark, raw, fail=False)
    got = {(r["column"], r["status"], r["found_type"]) for r in report.where("table = 'zones'").collect()}
    assert got == {("Code", "type_mismatch", "int"), ("Name", "missing", None), ("Label", "extra", "string")}
    with pytest.raises(SchemaValidationError, match="zones.Name missing"):
        validate_source_schemas(spark, raw)


@pytest.mark.parametrize("text", ['[{"anio":"2024"}] [{"anio":"2025"}]', '[{"anio":"2024"}] rest', "  ", "null"])
def test_feed_document_must_be_one_array(spark, text):
    docs = spark.createDataFrame([("made-up.json", text)], "feed_file string, value string")
    with pytest.raises(Exception):
        parse_documents(docs).collect()


def test_workbook_without_the_sheet_fails(spark):
    folder = tempfile.mkdtemp()
    _write(folder, "renamed.xlsx", workbook({"Rates": [(1, ["Fecha", "TipoCambio_USD_CRC"]), (2, ["2024-01-02", "1"])]}))
    with pytest.raises(Exception, match="Fecha.*TipoCambio_USD_CRC"):
        read_rate_workbooks(spark, folder).collect()


def test_emptied_partition_reads_as_empty(spark):
    from starload.sinks.store import TableStore

    store = TableStore(spark, tempfile.mkdtemp())
    rows = spark.createDataFrame([(1, 10), (2, 20)], "bucket int, x int")
    store.replace_partitions("t", rows, "bucket")
    store.replace_partitions("t", rows.where("x < 0"), "bucket", ["bucket=1"])
    assert [r.x for r in store.read_partitions("t").collect()] == [20]


def test_day_serials_may_be_padded(spark):
    from starload.functions.columns import parse_sheet_date

    rows = spark.createDataFrame([("45293",), ("000045293",), ("99999999999",)], "d string").select(parse_sheet_date("d").alias("d"))
    assert [str(r.d) for r in rows.collect()] == ["2024-01-02", "2024-01-02", "None"]


def test_date_numbers_follow_the_date_system_of_their_file(spark):
    folder = tempfile.mkdtemp()
    rows = {"Sheet1": [(1, ["Fecha", "TipoCambio_USD_CRC"]), (2, [0.75, 500]), (3, [40000, "501,5"]), (4, [-1, 502]), (5, ["40000", 503.25]),
                       (6, [2957004, 504]), (7, [None, 505]), (8, [41000.5, "s.d."])]}
    for name, system in (("a.xlsx", None), ("b.xlsx", "1"), ("c.xlsx", "false"), ("d.xlsx", "true")):
        _write(folder, name, workbook(rows, date1904=system))
    store = TableStore(spark, tempfile.mkdtemp())
    found = {(r.workbook[0], r.row_no): (str(r.date), float(r.tipoCambio)) for r in load_dated_rates(read_typed_rate_cells(spark, folder), store).collect()}
    since_1900 = {2: ("1899-12-30", 500), 3: ("2009-07-06", 501.5), 5: ("2009-07-06", 503.25), 6: ("9995-12-31", 504)}
    since_1904 = {2: ("1904-01-01", 500), 3: ("2013-07-07", 501.5), 5: ("2009-07-06", 503.25)}
    assert found == {(f, n): v for f in "abcd" for n, v in (since_1904 if f in "bd" else since_1900).items()}
    rejects = {r.ref: r.reason for r in store.read("rejects").collect()}
    assert {k: v for k, v in rejects.items() if k[0] == "b"} == {"b.xlsx:4": "bad_date", "b.xlsx:6": "bad_date", "b.xlsx:7": "bad_date", "b.xlsx:8": "bad_rate"}
    # Read as text, date numbers of both systems mean the same day.
    text = {r.workbook[0]: r.Fecha for r in read_rate_workbooks(spark, folder).where("row_no = 3").collect()}
    assert text == {"a": "40000", "b": "41462", "c": "40000", "d": "41462"}
