"""Profile raw lines before any cleaning. All statistics are exact."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import WEEKDAYS, month_start, utc_day
from tillbook.functions.values import (
    is_cancellation,
    is_plain_integer,
    read_instant,
    read_number,
)
from tillbook.operators.cleaning import (
    coerce_timestamp,
    drop_undated,
    select_cancellations,
)
from tillbook.operators.frames import labels, union_batches, with_columns_once
from tillbook.operators.running import with_running
from tillbook.schema import NUMERIC_FIELDS, RAW_FIELDS, TEXT_FIELDS

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Bit flags for the types a value can be parsed as, ordered from narrowest to widest.
_TYPE_BITS = {"bigint": 1, "double": 2, "timestamp": 4, "string": 8}


def anomalies() -> dict[str, Column]:
    """Return the conditions that flag a raw line as anomalous. A line can match several."""
    return {
        "negative_quantity": read_number("quantity") < 0,
        "nonpositive_price": read_number("unit_price") <= 0,
        "cancelled": is_cancellation(),
    }


def anomaly_counts(lines: DataFrame) -> DataFrame:
    """Count the lines with each anomaly, and the cancellations with a negative quantity."""
    return lines.agg(*count_by_condition(_anomaly_conditions()))


def cancellation_overlap(lines: DataFrame) -> DataFrame:
    """Return the count and share of cancellation lines with the expected negative quantity."""
    negative_count = F.count_if(anomalies()["negative_quantity"])
    return select_cancellations(lines).agg(
        negative_count.alias("cancelled_negative_rows"),
        F.count("*").alias("cancelled_rows"),
        F.try_divide(negative_count, F.count("*")).alias("negative_share"),
    )


def count_by_condition(conditions: dict[str, Column]) -> list[Column]:
    """Build a ``<name>_rows`` count expression for each condition."""
    return [
        F.count_if(condition).alias(f"{name}_rows")
        for name, condition in conditions.items()
    ]


def dataset_overview(lines: DataFrame, file_column: str = "source_file") -> DataFrame:
    """Return the file, row and column counts, and the earliest and latest timestamps."""
    return coerce_timestamp(lines).agg(
        F.count_distinct(file_column).alias("file_count"),
        F.count("*").alias("row_count"),
        F.lit(len(RAW_FIELDS)).cast("bigint").alias("column_count"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
    )


class DayProfile(NamedTuple):
    """Daily aggregates of raw lines, shared by several reports to avoid rescanning the input."""

    days: DataFrame

    @classmethod
    def of(cls, lines: DataFrame) -> "DayProfile":
        """Aggregate raw lines by day, grouping undated lines under a null day."""
        parsed = with_columns_once(lines, {"instant": read_instant("invoice_ts")})
        return cls(
            parsed.groupBy(utc_day("instant").alias("day")).agg(
                F.count("*").alias("rows"),
                F.min("instant").alias("first_ts"),
                F.max("instant").alias("last_ts"),
                *(F.count(field).alias(field) for field in RAW_FIELDS),
                *count_by_condition(_anomaly_conditions()),
            )
        )

    def summary(self) -> DataFrame:
        def missing_rate(*fields: str) -> Column:
            cell_count = len(fields) * F.sum("rows")
            return (cell_count - sum(map(F.sum, fields))) / cell_count

        other_fields = [field for field in RAW_FIELDS if field != "customer_id"]
        return self.days.agg(
            _sum_or_zero("rows").alias("row_count"),
            F.lit(len(RAW_FIELDS)).cast("bigint").alias("column_count"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.count("day").alias("day_count"),
            F.count_if(F.weekday("day") >= WEEKDAYS.index("Saturday")).alias(
                "weekend_days"
            ),
            _sum_or_zero(F.when(F.isnull("day"), F.col("rows"))).alias("undated_rows"),
            missing_rate("customer_id").alias("customer_missing_rate"),
            missing_rate(*other_fields).alias("other_missing_rate"),
            *_anomaly_totals(anomalies()),
        )

    def missing_values(self) -> DataFrame:
        return _missing_value_stats(
            self.days,
            _sum_or_zero("rows"),
            {field: _sum_or_zero(field) for field in RAW_FIELDS},
        )

    def anomalies(self) -> DataFrame:
        return self.days.agg(*_anomaly_totals(_anomaly_conditions()))

    def lines_per_day(self) -> DataFrame:
        return self._lines_per(F.col("day").alias("invoice_date")).orderBy(
            "invoice_date"
        )

    def lines_per_month(self) -> DataFrame:
        return self._lines_per(month_start("day").alias("month_start")).orderBy(
            "month_start"
        )

    def lines_per_weekday(self) -> DataFrame:
        weekday_name = F.lit(list(WEEKDAYS))[F.weekday("day")]
        return complete_weekdays(self._lines_per(weekday_name.alias("day_of_week")))

    def _lines_per(self, period: Column) -> DataFrame:
        return (
            self.days.dropna(subset="day")
            .groupBy(period)
            .agg(F.sum("rows").alias("row_count"))
        )


def profile_summary(lines: DataFrame) -> DataFrame:
    """Return a one-row summary of size, date range, missing rates and anomaly counts."""
    return DayProfile.of(lines).summary()


def column_types(
    lines: DataFrame,
    columns: Sequence[str] = RAW_FIELDS,
    file_column: str = "source_file",
) -> DataFrame:
    """Infer each column's narrowest type, and count the files in which each type is inferred."""
    file_masks = lines.groupBy(file_column).agg(
        *(F.bit_and(_compatible_type_mask(column)).alias(column) for column in columns)
    )
    type_masks = file_masks.unpivot([], list(columns), "column_name", "fits")
    type_masks = union_batches(
        type_masks, labels(lines.sparkSession, "column_name", columns)
    )
    overall_mask = F.coalesce(F.bit_and("fits"), F.lit(sum(_TYPE_BITS.values())))
    per_file_type = _narrowest_type(F.col("fits"))
    return type_masks.groupBy("column_name").agg(
        _narrowest_type(overall_mask).alias("inferred_type"),
        *(
            F.count_if(per_file_type == dtype).alias(f"{dtype}_files")
            for dtype in _TYPE_BITS
        ),
    )


def describe_numeric(
    lines: DataFrame, columns: Sequence[str] = NUMERIC_FIELDS
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and interpolated quartiles of parseable values.

    Spark's exact ``percentile`` holds all distinct values in one task. To avoid that, values are
    counted and ranked across tasks, and only those adjacent to each quartile are selected.
    """
    raw_counts = _value_counts(lines, columns)
    counts = (
        raw_counts.groupBy("column_name", read_number("value").alias("value"))
        .agg(F.sum("rows").alias("rows"))
        .withColumn("mass", F.col("value") * F.col("rows"))
        .where(F.isnotnull("mass"))
    )
    ranked = with_running(counts, ["rows", "mass"], order=["value"], by=["column_name"])
    ranked = union_batches(ranked, labels(lines.sparkSession, "column_name", columns))
    value = F.col("value")
    count = F.col("overall_rows")
    mean = F.col("overall_mass") / count
    sum_squared_deviations = F.sum(F.col("rows") * (value - mean) ** 2)
    return ranked.groupBy("column_name").agg(
        _sum_or_zero("rows").alias("value_count"),
        F.max(mean).alias("mean_value"),
        F.sqrt(F.try_divide(sum_squared_deviations, F.sum("rows") - 1)).alias(
            "std_dev"
        ),
        F.min(value).alias("min_value"),
        *(
            _quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ),
        F.max(value).alias("max_value"),
    )


def describe_categorical(
    lines: DataFrame, columns: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Compute count, distinct count and mode per column. Ties go to the value that sorts first."""
    counts = _value_counts(lines, columns)
    counts = union_batches(counts, labels(lines.sparkSession, "column_name", columns))
    sort_key = F.when(F.isnotnull("value"), F.struct(-F.col("rows"), "value"))
    return counts.groupBy("column_name").agg(
        _sum_or_zero("rows").alias("value_count"),
        F.count("value").alias("distinct_count"),
        F.min(sort_key)["value"].alias("top_value"),
        F.max("rows").alias("top_count"),
    )


def missing_profile(lines: DataFrame, columns: Sequence[str] = RAW_FIELDS) -> DataFrame:
    """Return each column's null count, null rate and percent label, highest null count first."""
    return _missing_value_stats(
        lines, F.count("*"), {column: F.count(column) for column in columns}
    )


def daily_row_counts(lines: DataFrame) -> DataFrame:
    """Count dated lines per day, in date order."""
    return _row_count_profile(lines).lines_per_day()


def monthly_row_counts(lines: DataFrame) -> DataFrame:
    """Count dated lines per month, in date order."""
    return _row_count_profile(lines).lines_per_month()


def weekday_row_counts(lines: DataFrame) -> DataFrame:
    """Count dated lines for all seven weekdays, with null for weekdays that have none."""
    return _row_count_profile(lines).lines_per_weekday()


def complete_weekdays(per_weekday: DataFrame, fill: float | None = None) -> DataFrame:
    """Expand a table keyed by ``day_of_week`` to all seven days and add ``position`` (Monday = 1).

    Missing days get null measures, so that "closed" is not mistaken for "nothing sold",
    or ``fill`` if provided.
    """
    all_weekdays = per_weekday.sparkSession.range(1, 8, numPartitions=1).select(
        F.element_at(F.lit(list(WEEKDAYS)), F.col("id").cast("int")).alias(
            "day_of_week"
        ),
        F.col("id").alias("position"),
    )
    completed = all_weekdays.join(per_weekday, "day_of_week", "left").orderBy(
        "position"
    )
    return completed if fill is None else completed.fillna(fill)


def _row_count_profile(lines: DataFrame) -> DayProfile:
    grouped_by_day = drop_undated(lines).groupBy(utc_day().alias("day"))
    return DayProfile(grouped_by_day.agg(F.count("*").alias("rows")))


def _anomaly_conditions() -> dict[str, Column]:
    checks = anomalies()
    return {
        **checks,
        "cancelled_negative": checks["cancelled"] & checks["negative_quantity"],
    }


def _anomaly_totals(names: Iterable[str]) -> list[Column]:
    return [_sum_or_zero(f"{name}_rows").alias(f"{name}_rows") for name in names]


def _missing_value_stats(
    df: DataFrame, row_count: Column, non_null_counts: Mapping[str, Column]
) -> DataFrame:
    structs = [
        F.struct(n.alias("filled"), F.lit(c).alias("name"))
        for c, n in non_null_counts.items()
    ]
    counts = df.agg(
        row_count.alias("rows"), F.sort_array(F.array(*structs)).alias("columns")
    )
    missing_count = F.col("rows") - F.col("column.filled")
    percent = F.try_divide((100 * missing_count).cast("decimal(20, 0)"), "rows")
    return counts.select(
        "rows", F.posexplode("columns").alias("index", "column")
    ).select(
        F.col("column.name").alias("column_name"),
        missing_count.alias("missing_count"),
        F.try_divide(missing_count, "rows").alias("missing_rate"),
        F.concat(F.bround(percent, 1).cast("string"), F.lit("%")).alias(
            "missing_label"
        ),
        (F.col("index") + 1).cast("bigint").alias("position"),
    )


def _value_counts(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    values = lines.unpivot([], list(columns), "column_name", "value").where(
        F.isnotnull("value")
    )
    return values.groupBy("column_name", "value").agg(F.count("*").alias("rows"))


def _quantile(probability: float) -> Column:
    """Interpolate between the two ranked values around the index ``probability * (n - 1)``."""
    index = probability * (F.col("overall_rows") - 1)
    lower = F.min(F.when(F.col("running_rows") > F.floor(index), F.col("value")))
    upper = F.min(F.when(F.col("running_rows") > F.ceil(index), F.col("value")))
    return lower + (upper - lower) * F.max(index - F.floor(index))


def _compatible_type_mask(column: str) -> Column:
    def to_mask(*dtypes: str) -> int:
        return sum(_TYPE_BITS[dtype] for dtype in dtypes)

    text = F.col(column)
    is_timestamp = read_instant(column).isNotNull()
    non_numeric = F.when(is_timestamp, to_mask("timestamp", "string")).otherwise(
        to_mask("string")
    )
    # Run cheap checks first: no parseable value sorts after the digits, and no number has a colon.
    return (
        F.when(text.isNull(), to_mask(*_TYPE_BITS))
        .when(text >= ":", to_mask("string"))
        .when(text.contains(":"), non_numeric)
        .when(
            ~text.contains(".") & is_plain_integer(column),
            to_mask("bigint", "double", "string"),
        )
        .when(read_number(column).isNotNull(), to_mask("double", "string"))
        .otherwise(non_numeric)
    )


def _narrowest_type(mask: Column) -> Column:
    return F.coalesce(
        *(F.when(mask.bitwiseAND(bit) > 0, dtype) for dtype, bit in _TYPE_BITS.items())
    )


def _sum_or_zero(column: Column | str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))
