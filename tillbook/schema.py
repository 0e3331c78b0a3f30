"""Column names and types of raw lines, the fact table and the input tables."""

# Maps the eight fields of a raw line to their header names in CSV files and workbooks.
HEADER_NAMES = {
    "invoice_no": "InvoiceNo",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_ts": "InvoiceDate",
    "unit_price": "UnitPrice",
    "customer_id": "CustomerID",
    "country": "Country",
}
RAW_FIELDS = tuple(HEADER_NAMES)
NUMERIC_FIELDS = ("quantity", "unit_price")
TEXT_FIELDS = ("invoice_no", "stock_code", "description", "customer_id", "country")

# Fact table columns, excluding the partition column ``invoice_date`` (UTC date of ``invoice_ts``).
FACT_TYPES = {
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "bigint",
    "invoice_ts": "timestamp",
    "unit_price": "double",
    "customer_id": "string",
    "country": "string",
    "sales_amount": "double",
}
FACT_COLUMNS = tuple(FACT_TYPES)
REQUIRED_COLUMNS = tuple(
    c for c in FACT_COLUMNS if c not in ("description", "customer_id")
)

RAW_SCHEMA = ", ".join(f"{field} string" for field in RAW_FIELDS)
FACT_SCHEMA = ", ".join(
    f"{column} {data_type}" for column, data_type in FACT_TYPES.items()
)
DELIVERED_LINES_SCHEMA = (
    f"source_file string, file_date date, line_no bigint, {RAW_SCHEMA}"
)
FILES_SCHEMA = "file_path string, modified_at timestamp, file_bytes binary"
REQUESTS_SCHEMA = (
    "request_id bigint, received_at timestamp, shop string, request_body string"
)

# Schemas of the Parquet tables in a data folder.
TABLE_SCHEMAS = {
    "invoice_lines": DELIVERED_LINES_SCHEMA,
    "fact_lines": FACT_SCHEMA,
    "landing_files": FILES_SCHEMA,
    "workbooks": FILES_SCHEMA,
    "load_requests": REQUESTS_SCHEMA,
    "product_list": "stock_code string, description string",
    "country_list": "country string",
}
