"""starload: a sales star-schema warehouse built as Spark jobs.

The package reads an operational sales extract (partners, articles, stock,
salespeople, invoices, credit notes and their lines), nested monthly sales
feeds and exchange-rate workbooks; it validates them, keeps customer,
product, salesperson and calendar dimensions under stable surrogate keys and
produces a sales fact table in US dollars and Costa Rican colones, plus the
reports, audits and streaming jobs a data team runs on top of it.

Subpackages:

* ``sources``   -- readers: Parquet landing tables, JSON feeds, workbooks, JDBC.
* ``sinks``     -- versioned table store, reject tables, JDBC publishing.
* ``functions`` -- column expressions (parsing, dates, money).
* ``operators`` -- reusable DataFrame operators (surrogate keys, lookups,
  quality checks).
* ``plans``     -- the loads, the warehouse run and the reports.
* ``streaming`` -- Structured Streaming versions of the loads.
"""

__all__ = ["schemas"]
