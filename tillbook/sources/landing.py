"""Landing zones: daily files of raw lines, staged for profiling and loading.

Shops deliver ``SHOP/transactions/transactions_<date>.csv`` alongside two master data files,
``SHOP/products.csv`` and ``SHOP/countries.csv``; any other file is unrecognized. Lines extracted
from workbooks are stored in one folder per day, and each folder is treated as one daily file.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.filesystem import FileSystem
from tillbook.functions.sql_text import is_in_values
from tillbook.functions.values import DATE_PATTERN
from tillbook.operators.skew import Lookup
from tillbook.schema import FILES_SCHEMA, HEADER_NAMES, RAW_FIELDS
from tillbook.sources import shop_csv
from tillbook.sources.daily_csv import DAY_FOLDER_PREFIX, read_daily_csv
from tillbook.sources.files import Files, is_archive, stream_files
from tillbook.sources.master_csv import MASTER_COLUMNS
from tillbook.sources.tables import escape_glob, read_parquet

# Select up to this many files with an IN filter, which unlike a join is pushed down to the scan.
MAX_NAMED_FILES = 10_000

LAYOUTS = ("shops", "shop", "days")

_SHOP = r"\A(?!\.\.?/)[^/]+"
_DAILY_PATH = rf"{_SHOP}/transactions/transactions_({DATE_PATTERN})\.csv\z"
_MASTER_PATH = rf"{_SHOP}/({'|'.join(MASTER_COLUMNS)})\.csv\z"
_PART = r"part-[^/]+\z"
_DAY_PART_PATH = rf"\A{DAY_FOLDER_PREFIX}({DATE_PATTERN})/{_PART}"
_MASTER_PART_PATH = rf"\A({'|'.join(MASTER_COLUMNS)})/{_PART}"
_DAILY_GLOB = "transactions/transactions_????-??-??.csv"


@dataclass(frozen=True)
class Landing:
    """Location and read options for a landing zone. Jobs also accept a plain ``path``.

    ``layout`` is ``shops`` for a folder or archive of shops, ``shop`` for a single shop's folder,
    or ``days`` for date partitions. It defaults to ``shops``, unless the folder has date partitions
    and no daily shop files. ``date_formats`` lists the timestamp formats that loads accept in
    addition to the default, such as ``M/d/yyyy H:mm``.
    """

    path: str
    layout: str | None = None
    date_formats: Sequence[str] = ()

    @classmethod
    def of(cls, source: "Source") -> "Landing":
        return source if isinstance(source, Landing) else cls(source)

    def resolved_layout(self, spark: SparkSession) -> str:
        allowed = LAYOUTS[:1] if is_archive(self.path) else LAYOUTS
        if self.layout not in (None, *allowed):
            raise ValueError(
                f"the layout of {self.path} must be one of: {', '.join(allowed)}"
            )
        if self.layout or is_archive(self.path):
            return self.layout or "shops"
        matches = FileSystem(spark, self.path).matches
        root = escape_glob(self.path)
        has_day_folders = matches(f"{root}/{DAY_FOLDER_PREFIX}*")
        return (
            "days"
            if has_day_folders and not matches(f"{root}/*/{_DAILY_GLOB}")
            else "shops"
        )


Source = str | Landing


class LandingZone(ABC):
    """A filterable set of daily files. Files that are filtered out are not read."""

    @abstractmethod
    def daily_files(self) -> DataFrame:
        """Return ``file_path`` and ``file_date`` for each daily file, including empty files."""

    @abstractmethod
    def headers(self) -> DataFrame:
        """Return ``file_path`` and ``header`` (the list of column names) for each daily file."""

    @abstractmethod
    def lines(self) -> DataFrame:
        """Return ``file_path``, ``file_date`` and the eight raw fields for every line."""

    @abstractmethod
    def _narrowed(self, keep: Callable[[DataFrame], DataFrame]) -> "LandingZone":
        """Return the zone filtered by ``keep``, which may use only ``file_path`` and ``file_date``."""

    def where(self, condition: Column) -> "LandingZone":
        """Filter files by a condition on ``file_path`` and ``file_date``."""
        return self._narrowed(lambda rows: rows.where(condition))

    def only(self, paths_df: DataFrame) -> "LandingZone":
        """Keep only the files listed in the ``file_path`` column of ``paths_df``."""
        lookup = Lookup.of(
            paths_df.select("file_path").dropna().distinct(), "file_path"
        )
        if lookup.row_count <= MAX_NAMED_FILES and lookup.fits_broadcast:
            return self.where(
                is_in_values("file_path", [path for (path,) in lookup.rows.collect()])
            )
        return self._narrowed(lambda rows: lookup.join_to(rows, "semi"))

    def without(self, paths_df: DataFrame) -> "LandingZone":
        """Exclude the files listed in the ``file_path`` column of ``paths_df``."""
        lookup = Lookup.of(paths_df.select("file_path").distinct(), "file_path")
        return (
            self._narrowed(lambda rows: lookup.join_to(rows, "anti"))
            if lookup.row_count
            else self
        )


@dataclass(frozen=True)
class ShopFolders(LandingZone):
    """A landing zone of CSV files delivered by shops, each with its own header."""

    files: Files

    @classmethod
    def of(cls, files: Files) -> "ShopFolders":
        """Create a landing zone from the daily files in a file collection."""
        daily_df = files.rows.select("*", _extract_file_date()).where(
            "file_date IS NOT NULL"
        )
        return cls(replace(files, rows=daily_df))

    def daily_files(self) -> DataFrame:
        return self.files.rows.select("file_path", "file_date")

    def headers(self) -> DataFrame:
        return shop_csv.read_headers(self.files)

    def lines(self) -> DataFrame:
        return shop_csv.read_lines(self.files, RAW_FIELDS, _extract_file_date())

    def _narrowed(self, keep: Callable[[DataFrame], DataFrame]) -> "ShopFolders":
        return ShopFolders(replace(self.files, rows=keep(self.files.rows)))


@dataclass(frozen=True)
class DayFolders(LandingZone):
    """A landing zone of date partitions written by ``write_daily_csv``."""

    days: DataFrame
    stored: DataFrame

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "DayFolders":
        """Create a landing zone from all date partitions under ``root``."""
        names = FileSystem(spark, root).names(f"{root}/transactions")
        days = F.lit([name.partition("=")[2] for name in names if "=" in name])
        days_df = spark.range(1).select(
            F.explode(days.cast("array<date>")).alias("file_date")
        )
        lines_df = read_daily_csv(spark, root).withColumnRenamed(
            "landing_date", "file_date"
        )
        path = F.concat(F.lit(DAY_FOLDER_PREFIX), "file_date").alias("file_path")
        return cls(days_df.select(path, "*"), lines_df.select(path, "*"))

    def daily_files(self) -> DataFrame:
        return self.days

    def headers(self) -> DataFrame:
        return self.days.select(
            "file_path", F.lit(list(HEADER_NAMES.values())).alias("header")
        )

    def lines(self) -> DataFrame:
        return self.stored

    def _narrowed(self, keep: Callable[[DataFrame], DataFrame]) -> "DayFolders":
        return DayFolders(keep(self.days), keep(self.stored))


def open_landing(
    spark: SparkSession, source: Source, day: date | None = None
) -> LandingZone:
    """Open the landing zone in a folder or archive.

    If ``day`` is given, list only that date's files and raise ``FileNotFoundError`` if none exist.
    """
    landing = Landing.of(source)
    if landing.resolved_layout(spark) == "days":
        zone = DayFolders.at(spark, landing.path)
    else:
        zone = ShopFolders.of(_list_shop_files(spark, landing, day))
    if day:
        zone = zone.where(F.col("file_date") == day)
        if zone.daily_files().isEmpty():
            raise FileNotFoundError(f"no daily file is dated {day}")
    return zone


def read_landing(spark: SparkSession, source: Source) -> DataFrame:
    """Read the lines of all daily files into one DataFrame."""
    return open_landing(spark, source).lines()


def read_day(spark: SparkSession, source: Source, day: date) -> DataFrame:
    """Read the lines of one date's files. Raise ``FileNotFoundError`` if it has no files."""
    return open_landing(spark, source, day).lines()


def landed_files(spark: SparkSession, source: Source) -> Files:
    """List only the daily and master data files, with ``shop``, ``kind`` and ``file_date``."""
    landing = Landing.of(source)
    if landing.resolved_layout(spark) != "days":
        files = _list_shop_files(spark, landing)
        return replace(
            files, rows=classify_files(files.rows).where(F.isnotnull("kind"))
        )
    files = Files.in_folder(spark, landing.path)
    part_files_df = classify_parts(files.rows).where(
        "kind IS NOT NULL AND size_bytes > 0"
    )
    return replace(files, rows=part_files_df)


def read_shop_masters(files: Files, name: str) -> DataFrame:
    """Read ``products`` or ``countries`` master data from ``landed_files``, adding ``shop``."""
    master_files = replace(files, rows=files.rows.where(F.col("kind") == name))
    return with_shop(shop_csv.read_lines(master_files, MASTER_COLUMNS[name])).drop(
        "file_path"
    )


def stream_shop_files(
    spark: SparkSession, source: Source, files_per_batch: int | None = None
) -> Files:
    """Stream shop files as they arrive. Folder sources list only each shop's ``transactions``."""
    landing = Landing.of(source)
    if landing.layout == "days":
        raise ValueError(
            "day folders are replaced, not added to, so they cannot be streamed"
        )
    root, shop = _resolve_root_and_shop(spark, landing)
    return stream_files(
        spark, root, f"{escape_glob(shop) or '*'}/transactions", files_per_batch
    )


def classify_files(files: DataFrame) -> DataFrame:
    """Add ``shop``, ``kind`` (daily, products, countries, otherwise null) and ``file_date``."""
    return _classify_files(with_shop(files), _DAILY_PATH, _MASTER_PATH)


def classify_parts(files: DataFrame) -> DataFrame:
    """Classify ``days`` layout part files like ``classify_files``, with ``shop`` set to ``""``."""
    return _classify_files(
        files.withColumn("shop", F.lit("")), _DAY_PART_PATH, _MASTER_PART_PATH
    )


def with_shop(rows: DataFrame) -> DataFrame:
    """Add ``shop``, the first segment of ``file_path``."""
    return rows.withColumn("shop", F.substring_index("file_path", "/", 1))


def daily_path(shop: Column, day: Column) -> Column:
    """Build the relative path of a shop's daily file for a date."""
    return F.concat(shop, F.lit("/transactions/transactions_"), day, F.lit(".csv"))


def _extract_file_date(daily_pattern: str = _DAILY_PATH) -> Column:
    return (
        F.regexp_extract("file_path", daily_pattern, 1)
        .try_cast("date")
        .alias("file_date")
    )


def _classify_files(
    files: DataFrame, daily_pattern: str, master_pattern: str
) -> DataFrame:
    master_kind = F.nullif(F.regexp_extract("file_path", master_pattern, 1), F.lit(""))
    kind = F.when(_extract_file_date(daily_pattern).isNotNull(), "daily").otherwise(
        master_kind
    )
    return files.select("*", kind.alias("kind"), _extract_file_date(daily_pattern))


def _list_shop_files(
    spark: SparkSession, landing: Landing, day: date | None = None
) -> Files:
    """List shop files. ``day`` prunes the listing, but other files may still be included."""
    name = f"transactions/transactions_{day}.csv" if day else ""
    if not is_archive(landing.path):
        root, shop = _resolve_root_and_shop(spark, landing)
        return Files.in_folder(spark, root, shop, only="" if shop else name)
    archive_df = read_parquet(spark, landing.path, FILES_SCHEMA)
    if day:
        # Unlike a regex, these filters let the scan skip row groups and prune date partitions.
        archive_df = archive_df.where(F.col("file_path").endswith(name))
        if "file_date" in archive_df.columns:
            archive_df = archive_df.where(F.col("file_date") == day)
    return Files.in_archive(archive_df)


def _resolve_root_and_shop(spark: SparkSession, landing: Landing) -> tuple[str, str]:
    """Return the root of the shop paths and the shop name (empty unless the layout is ``shop``)."""
    if landing.layout != "shop":
        return landing.path, ""
    root, _, shop = (
        FileSystem(spark, landing.path).qualified(landing.path).rpartition("/")
    )
    return root, shop
