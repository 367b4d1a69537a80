-- The warehouse tables of one run over the source tables, in plain SQL.
-- Used as an independent statement of the load rules: each report appends its
-- own SELECT (and further common table expressions) after this WITH list.
WITH
sheet_cells AS (
  SELECT workbook, row_no, trim(Fecha) AS f, replace(trim(TipoCambio_USD_CRC), ',', '.') AS r
  FROM rate_sheet WHERE sheet = 'Sheet1'
),
rate_rows AS (
  SELECT workbook, row_no, date, tipoCambio,
         CASE WHEN date IS NULL THEN 'bad_date' WHEN tipoCambio IS NULL THEN 'bad_rate' END AS reason
  FROM (
    SELECT workbook, row_no,
      CASE
        WHEN regexp_matches(f, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(f, '%Y-%m-%d') AS DATE)
        WHEN regexp_matches(f, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN CAST(try_strptime(f, '%Y-%m-%d %H:%M:%S') AS DATE)
        WHEN regexp_matches(f, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(f, '%m/%d/%Y') AS DATE)
        WHEN regexp_matches(f, '^[0-9]+$') AND TRY_CAST(f AS INTEGER) <= 2958465 THEN CAST(DATE '1899-12-30' + TRY_CAST(f AS INTEGER) AS DATE)
      END AS date,
      CASE WHEN regexp_matches(r, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(r AS DECIMAL(19,6)) END AS tipoCambio
    FROM sheet_cells
  ) parsed
),
dim_time AS (
  SELECT CAST(row_number() OVER (ORDER BY date, workbook, row_no) AS BIGINT) AS idTime, date,
         CAST(day(date) AS INTEGER) AS day, strftime(date, '%B') AS month, CAST(year(date) AS INTEGER) AS year,
         tipoCambio, CAST(month(date) AS INTEGER) AS numberMonth, CAST(quarter(date) AS INTEGER) AS quarter
  FROM rate_rows WHERE reason IS NULL
),
time_keys AS (
  SELECT date, max(idTime) AS idTime, arg_max(tipoCambio, idTime) AS tipoCambio FROM dim_time GROUP BY date
),
month_rates AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS numberMonth,
         arg_min(date, date) AS date, arg_min(idTime, date) AS idTime, arg_min(tipoCambio, date) AS tipoCambio,
         CAST(count(*) AS INTEGER) AS days
  FROM time_keys GROUP BY 1, 2
),
zone_names AS (SELECT Code, max(Name) AS zname FROM zones GROUP BY Code),
dim_customer_src AS (
  SELECT CAST(row_number() OVER (ORDER BY p.CardCode) AS BIGINT) AS idCustomer, p.CardCode AS cardCode,
         p.CardName AS cardName, p.CardType AS cardType, coalesce(p.Country, 'NA') AS country,
         coalesce(z.zname, 'Sin Zona') AS zone
  FROM partners p LEFT JOIN zone_names z ON p.U_Zona = z.Code
  WHERE p.CardType = 'C'
),
brand_names AS (SELECT Code, max(Name) AS bname FROM brands GROUP BY Code),
stock_cost AS (
  SELECT ItemCode, sum(CAST(AvgPrice * 1000000 AS HUGEINT)) AS micros, count(AvgPrice) AS n
  FROM warehouse_stock GROUP BY ItemCode
),
dim_product_src AS (
  SELECT CAST(row_number() OVER (ORDER BY a.ItemCode) AS BIGINT) AS idProduct, a.ItemCode AS itemCode,
         a.ItemName AS itemName, coalesce(b.bname, 'Sin Marca') AS brand,
         CAST(trunc(a.OnHand) AS INTEGER) AS onHand,
         CAST(CAST(CASE WHEN s.n IS NULL OR s.n = 0 THEN 0
                        WHEN s.micros >= 0 THEN (2 * s.micros + s.n * 10000) // (2 * s.n * 10000)
                        ELSE -((2 * (-s.micros) + s.n * 10000) // (2 * s.n * 10000)) END AS DECIMAL(12,0))
              * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(10,2)) AS avgPrice,
         coalesce(a.CardCode, 'NA') AS cardCode, CAST(NULL AS VARCHAR) AS whsCode, CAST(NULL AS VARCHAR) AS whsName
  FROM articles a
  LEFT JOIN brand_names b ON a.U_Marca = b.Code
  LEFT JOIN stock_cost s ON a.ItemCode = s.ItemCode
),
dim_salesperson_src AS (
  SELECT CAST(row_number() OVER (ORDER BY SlpCode) AS BIGINT) AS idSalesPerson, SlpCode AS slpCode,
         SlpName AS slpName, Active AS active, U_Gestor AS gestor
  FROM salespeople WHERE Active = 'Y'
),
doc_lines AS (
  SELECT 'invoice' AS doc_type, 1 AS sign, l.DocEntry, l.LineNum, h.DocDate, h.CreateTs, h.CardCode, h.SlpCode,
         l.ItemCode, l.WhsCode, l.Quantity, l.Price
  FROM invoice_lines l JOIN invoices h ON l.DocEntry = h.DocEntry
  UNION ALL
  SELECT 'credit_note', -1, l.DocEntry, l.LineNum, h.DocDate, h.CreateTs, h.CardCode, h.SlpCode,
         l.ItemCode, l.WhsCode, l.Quantity, l.Price
  FROM credit_note_lines l JOIN credit_notes h ON l.DocEntry = h.DocEntry
),
doc_keyed AS (
  SELECT d.*, c.idCustomer, p.idProduct, s.idSalesPerson, t.idTime, t.tipoCambio,
         CASE WHEN c.idCustomer IS NULL THEN 'no_customer' WHEN p.idProduct IS NULL THEN 'no_product'
              WHEN s.idSalesPerson IS NULL THEN 'no_salesperson' WHEN t.idTime IS NULL THEN 'no_time' END AS reason
  FROM doc_lines d
  LEFT JOIN (SELECT cardCode, max(idCustomer) AS idCustomer FROM dim_customer_src GROUP BY cardCode) c ON d.CardCode = c.cardCode
  LEFT JOIN (SELECT itemCode, max(idProduct) AS idProduct FROM dim_product_src GROUP BY itemCode) p ON d.ItemCode = p.itemCode
  LEFT JOIN (SELECT slpCode, max(idSalesPerson) AS idSalesPerson FROM dim_salesperson_src GROUP BY slpCode) s ON d.SlpCode = s.slpCode
  LEFT JOIN time_keys t ON d.DocDate = t.date
),
doc_facts AS (
  SELECT idTime, idCustomer, idProduct, idSalesPerson,
         CAST(sign * Quantity AS DECIMAL(19,6)) AS quantity, Price AS price,
         CAST(CAST(sign * Quantity * Price AS DECIMAL(28,6)) * tipoCambio AS DECIMAL(28,6)) AS docTotal,
         CAST(sign * Quantity * Price AS DECIMAL(28,6)) AS doctTotalFC,
         'documents' AS feed, doc_type, DocEntry, LineNum, DocDate, CreateTs
  FROM doc_keyed WHERE reason IS NULL
),
feed_entries AS (
  SELECT feed_file, period_pos, CAST(pos - 1 AS INTEGER) AS sale_pos, anio, mes,
         sale.item AS item, sale.cantidad AS cantidad, sale.precio AS precio
  FROM (SELECT feed_file, period_pos, anio, mes, unnest(ventas) AS sale, generate_subscripts(ventas, 1) AS pos
        FROM monthly_feed) x
),
feed_parsed AS (
  SELECT feed_file, period_pos, sale_pos, item,
    CASE WHEN regexp_matches(trim(cantidad), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(cantidad) AS DECIMAL(19,6)) END AS qty,
    CASE WHEN regexp_matches(trim(precio), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(precio) AS DECIMAL(19,6)) END AS unit_price,
    CASE WHEN regexp_matches(trim(anio), '^[0-9]{1,4}$') AND regexp_matches(trim(mes), '^[0-9]{1,2}$')
              AND TRY_CAST(trim(anio) AS INTEGER) >= 1 AND TRY_CAST(trim(mes) AS INTEGER) BETWEEN 1 AND 12
         THEN make_date(TRY_CAST(trim(anio) AS INTEGER), TRY_CAST(trim(mes) AS INTEGER), 1) END AS month
  FROM feed_entries
),
feed_checked AS (
  SELECT *, (item IS NOT NULL AND qty IS NOT NULL AND unit_price IS NOT NULL AND month IS NOT NULL) AS valid
  FROM feed_parsed
),
feed_unknown AS (
  SELECT item, first_file, first_period_pos, first_sale_pos, first_price, entries FROM (
    SELECT item, feed_file AS first_file, period_pos AS first_period_pos, sale_pos AS first_sale_pos,
           CAST(unit_price AS DECIMAL(10,2)) AS first_price,
           count(*) OVER (PARTITION BY item) AS entries,
           row_number() OVER (PARTITION BY item ORDER BY feed_file, period_pos, sale_pos) AS rn
    FROM feed_checked
    WHERE valid AND item NOT IN (SELECT itemCode FROM dim_product_src)
  ) u WHERE rn = 1
),
dim_product AS (
  SELECT * FROM dim_product_src
  UNION ALL
  SELECT (SELECT coalesce(max(idProduct), 0) FROM dim_product_src) + CAST(row_number() OVER (ORDER BY first_file, first_period_pos, first_sale_pos) AS BIGINT),
         item, 'Producto ' || item, 'Desconocido', 0, first_price, 'DUMMY', 'WH01', 'Warehouse JSON'
  FROM feed_unknown
),
dim_customer AS (
  SELECT * FROM dim_customer_src
  UNION ALL
  SELECT (SELECT coalesce(max(idCustomer), 0) FROM dim_customer_src) + 1, 'DUMMY_JSON', 'Cliente JSON', 'C', 'XXX', 'Desconocido'
  WHERE NOT EXISTS (SELECT 1 FROM dim_customer_src WHERE cardCode = 'DUMMY_JSON')
),
dim_salesperson AS (
  SELECT * FROM dim_salesperson_src
  UNION ALL
  SELECT (SELECT coalesce(max(idSalesPerson), 0) FROM dim_salesperson_src) + 1, -1, 'Vendedor JSON', NULL, NULL
  WHERE NOT EXISTS (SELECT 1 FROM dim_salesperson_src WHERE slpCode = -1)
),
feed_keyed AS (
  SELECT f.*, p.idProduct, m.idTime, m.tipoCambio,
         CASE WHEN m.idTime IS NULL THEN 'no_month' WHEN m.tipoCambio IS NULL THEN 'no_rate' END AS reason
  FROM feed_checked f
  LEFT JOIN (SELECT itemCode, max(idProduct) AS idProduct FROM dim_product GROUP BY itemCode) p ON f.item = p.itemCode
  LEFT JOIN month_rates m ON f.month = make_date(m.year, m.numberMonth, 1)
  WHERE f.valid
),
monthly_facts AS (
  SELECT idTime,
         (SELECT max(idCustomer) FROM dim_customer WHERE cardCode = 'DUMMY_JSON') AS idCustomer,
         idProduct,
         (SELECT max(idSalesPerson) FROM dim_salesperson WHERE slpCode = -1) AS idSalesPerson,
         CAST(CAST(trunc(qty) AS BIGINT) AS DECIMAL(19,6)) AS quantity, unit_price AS price,
         CAST(CAST(qty * unit_price AS DECIMAL(28,6)) * tipoCambio AS DECIMAL(28,6)) AS docTotal,
         CAST(qty * unit_price AS DECIMAL(28,6)) AS doctTotalFC,
         'monthly' AS feed, feed_file, period_pos, sale_pos, month
  FROM feed_keyed WHERE reason IS NULL
),
facts AS (
  SELECT idTime, idCustomer, idProduct, idSalesPerson, quantity, price, docTotal, doctTotalFC, feed, doc_type, DocEntry, DocDate, CreateTs
  FROM doc_facts
  UNION ALL
  SELECT idTime, idCustomer, idProduct, idSalesPerson, quantity, price, docTotal, doctTotalFC, feed,
         CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT), CAST(NULL AS DATE), CAST(NULL AS TIMESTAMP)
  FROM monthly_facts
),
rejects AS (
  SELECT 'rates' AS feed, workbook || ':' || CAST(row_no AS VARCHAR) AS ref, reason FROM rate_rows WHERE reason IS NOT NULL
  UNION ALL
  SELECT 'documents', doc_type || ':' || CAST(DocEntry AS VARCHAR) || ':' || CAST(LineNum AS VARCHAR), reason FROM doc_keyed WHERE reason IS NOT NULL
  UNION ALL
  SELECT 'monthly', feed_file || ':' || CAST(period_pos AS VARCHAR) || ':' || CAST(sale_pos AS VARCHAR), 'invalid' FROM feed_checked WHERE NOT valid
  UNION ALL
  SELECT 'monthly', feed_file || ':' || CAST(period_pos AS VARCHAR) || ':' || CAST(sale_pos AS VARCHAR), reason FROM feed_keyed WHERE reason IS NOT NULL
)
