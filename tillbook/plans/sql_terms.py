"""Shared SQL expressions and CTEs for the DuckDB versions of the queries."""

from tillbook.functions.values import NULL_MARKERS
from tillbook.plans.settings import REPORTING_PERIOD
from tillbook.schema import FACT_COLUMNS, HEADER_NAMES, RAW_FIELDS

RAW_FIELDS_SQL = ", ".join(RAW_FIELDS)
FACT_COLUMNS_SQL = ", ".join(FACT_COLUMNS)
IN_PERIOD = f"instant BETWEEN '{REPORTING_PERIOD.start:%F %T}' AND '{REPORTING_PERIOD.end:%F %T}'"


def number_sql(expr: str) -> str:
    """Return SQL that parses a raw field as a finite number, or null if it is invalid."""
    matches_format = (
        rf"regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    value = f"try_cast(trim({expr}) AS DOUBLE)"
    return f"CASE WHEN {matches_format} AND isfinite({value}) THEN {value} END"


def timestamp_sql(expr: str) -> str:
    """Return SQL that parses a raw field as a timestamp, or null if it is invalid."""
    time_pattern = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    matches_format = rf"regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d( {time_pattern})?') AND {expr} >= '0001'"
    return f"CASE WHEN {matches_format} THEN try_cast({expr} AS TIMESTAMP) END"


def null_if_missing(expr: str) -> str:
    """Return SQL that converts empty strings and null markers to null."""
    markers = ", ".join(f"'{marker}'" for marker in ("", *NULL_MARKERS))
    return f"if({expr} IN ({markers}), NULL, {expr})"


def exact_amount_sql(amount: str) -> str:
    """Return SQL that rounds an amount to six decimal places, or null if it is not finite."""
    return f"try_cast({amount} AS DECIMAL(28, 6))"


def union_per_column(template: str, columns: tuple[str, ...]) -> str:
    """Substitute each column for ``COLUMN`` in a ``SELECT`` template and union the queries."""
    return " UNION ALL ".join(template.replace("COLUMN", column) for column in columns)


def typed_ctes(lines_table: str) -> str:
    """Build the ``typed`` (parsed raw lines) and ``loadable`` (valid fact rows) CTEs."""
    return f"""
        typed AS (
            SELECT *, {number_sql("quantity")} AS units, {number_sql("unit_price")} AS price,
                   {timestamp_sql("invoice_ts")} AS instant, instant::DATE AS invoice_date,
                   trunc({number_sql("customer_id")})::HUGEINT::VARCHAR AS customer,
                   coalesce(invoice_no LIKE 'C%', false) AS cancelled,
                   units IS NOT NULL AND price IS NOT NULL AND instant IS NOT NULL AS complete,
                   complete AND NOT cancelled AS kept,
                   kept AND (invoice_no IS NULL OR stock_code IS NULL OR country IS NULL
                             OR units <> trunc(units) OR abs(units) >= 2 ** 63
                             OR (customer_id IS NOT NULL AND customer IS NULL)) AS faulty
            FROM {lines_table}
        ),
        loadable AS (
            SELECT * REPLACE (units::BIGINT AS quantity, instant AS invoice_ts,
                              price AS unit_price, customer AS customer_id),
                   units * price AS sales_amount
            FROM typed WHERE kept AND NOT faulty
        )"""


def csv_lines_ctes(files_table: str) -> str:
    """Build the ``records`` (parsed CSV records) and ``landed`` (raw data lines) CTEs."""
    select_list = ", ".join(
        f"cells[list_position(header, '{name}')] AS {field}"
        for field, name in HEADER_NAMES.items()
    )
    return rf"""
        records AS (
            SELECT file_path, file_date, record_no, list_transform(
                       regexp_extract_all(record || ',', '((?:"[^"]*")+|[^,]*),', 1),
                       lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
                   ) AS texts
            FROM (
                SELECT file_path, file_date, unnest(found) AS record,
                       generate_subscripts(found, 1) AS record_no
                FROM (
                    SELECT file_path, file_date, regexp_extract_all(
                               regexp_replace(decode(file_bytes), '^\x{{FEFF}}', ''),
                               '(?:"[^"]*"|[^"\r\n])+'
                           ) AS found
                    FROM {files_table}
                )
            )
        ),
        landed AS (
            SELECT file_path, file_date, {select_list}
            FROM (
                SELECT *, first(texts) OVER (PARTITION BY file_path ORDER BY record_no) AS header,
                       list_transform(texts, lambda text: {null_if_missing("text")}) AS cells
                FROM records
            )
            WHERE record_no > 1
        )"""


def sales_cte(fact_table: str) -> str:
    """Build the ``sales`` CTE: positive, finite sales with their date and decimal amount."""
    return f"""
        sales AS (
            SELECT {FACT_COLUMNS_SQL}, invoice_ts::DATE AS invoice_date, {exact_amount_sql("sales_amount")} AS exact_amount
            FROM {fact_table} WHERE isfinite(sales_amount) AND sales_amount > 0
        )"""


def day_totals_sql(fact_table: str) -> str:
    """Build a query for the daily control totals of a fact table."""
    return f"""
        SELECT invoice_ts::DATE AS invoice_date, count(*) AS row_count,
               count(DISTINCT invoice_no) AS invoice_count, sum(quantity)::BIGINT AS total_quantity,
               coalesce(sum(sales_amount) FILTER (isfinite(sales_amount)), 0) AS total_amount
        FROM {fact_table} GROUP BY 1"""


TYPED_CTES = typed_ctes("invoice_lines")
SALES_CTE = sales_cte("fact_lines")
BASKET_CTES = (
    f"{SALES_CTE}, items AS (SELECT DISTINCT invoice_no, stock_code FROM sales)"
)

DAILY_MART_SQL = """
    SELECT invoice_date, country, sum(sales_amount) AS total_sales_amount,
           sum(quantity)::BIGINT AS total_quantity, count(DISTINCT invoice_no) AS transaction_count,
           count(DISTINCT customer_id) AS unique_customers
    FROM sales GROUP BY invoice_date, country"""

# Defines ``files`` (shop files, excluding unrecognized paths) and ``daily_files``.
FILE_CTES = r"""
    files AS (
        SELECT *, split_part(file_path, '/', 1) AS shop,
               try_cast(regexp_extract(
                   file_path, '^[^/]+/transactions/transactions_(\d{4}-\d\d-\d\d)\.csv$', 1
               ) AS DATE) AS file_date,
               if(file_date IS NOT NULL, 'daily',
                  regexp_extract(file_path, '^[^/]+/(products|countries)\.csv$', 1)) AS kind
        FROM landing_files WHERE kind <> ''
    ),
    daily_files AS (SELECT * FROM files WHERE kind = 'daily')"""

# Extends ``FILE_CTES`` with ``records``, ``landed``, ``typed`` and ``loadable`` for daily files,
# ``verdicts`` (per-file validation results) and ``accepted`` (fact rows from files that pass).
LANDED_CTES = rf"""{FILE_CTES}, {csv_lines_ctes("daily_files")}, {typed_ctes("landed")},
    verdicts AS (
        SELECT file_path, file_date, count(*) FILTER (faulty) = 0 AS is_accepted,
               if(is_accepted, 'loaded', 'rejected') AS status, count(kept) AS rows_before,
               if(is_accepted, count(*) FILTER (kept), 0) AS rows_loaded,
               if(is_accepted, coalesce(sum(units * price) FILTER (kept), 0), 0) AS amount_loaded
        FROM daily_files LEFT JOIN typed USING (file_path, file_date)
        GROUP BY file_path, file_date
    ),
    accepted AS (
        SELECT * FROM loadable WHERE file_path IN (SELECT file_path FROM verdicts WHERE is_accepted)
    )"""
