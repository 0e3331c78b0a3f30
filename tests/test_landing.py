"""Tests for reading, writing and publishing landing zone CSV files."""

import csv
import io
from datetime import date
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.building import (
    make_csv_bytes,
    daily,
    make_raw_line,
    create_raw_df,
    write_archive,
    write_folder,
)
from tests.comparing import assert_same_rows, collect_rows, read_table_rows
from tillbook.functions.dates import Period
from tillbook.jobs.landing import (
    build_landing_manifest,
    merge_master_lists,
    prepare_landing,
    publish_landing_zone,
)
from tillbook.schema import HEADER_NAMES, RAW_FIELDS
from tillbook.sources import landing, shop_csv
from tillbook.sources.daily_csv import write_daily_csv
from tillbook.sources.files import Files
from tillbook.sources.landing import Landing, open_landing, read_day, read_landing
from tillbook.sources.master_csv import read_master_csv, write_master_csv

# Synthetic data covering every edge case of the format in one file.
IRREGULAR_CSV = (
    b'\xef\xbb\xbf\r\n"Description",Till,InvoiceNo,Description\r\n'
    b'"A ""B"", C",1,007,again,surplus\n'
    b"\n"
    b'"ONE\r\n\nTWO ""\n"" THREE","x\ny",2\r\n'
    b" back\\slash\\ ,,NA\n"
    b'"",,"null"\n'
    b" \n"
    b"short"
)
IRREGULAR_LINES = [
    ("007", 'A "B", C'),
    ("2", 'ONE\r\n\nTWO "\n" THREE'),
    (None, " back\\slash\\ "),
    (None, None),
    (None, " "),
    (None, "short"),
]


def make_adversarial_lines():
    """Generate lines with random text made of characters that CSV tools treat specially."""
    rng = Random(12)

    def make_text():
        return "".join(
            rng.choices('"",\\\r\n\0\t #\'a\ufeff\x85\u2028', k=rng.randrange(6))
        )

    return [
        make_raw_line(description=make_text(), country=make_text()) for _ in range(2000)
    ]


ADVERSARIAL_LINES = make_adversarial_lines()


@pytest.mark.parametrize("chunk_bytes", [13, 10**6])
@pytest.mark.parametrize("write", [write_folder, write_archive])
def test_parses_irregular_csv(spark, tmp_path, monkeypatch, write, chunk_bytes):
    monkeypatch.setattr(shop_csv, "CHUNK_BYTES", chunk_bytes)
    files = {
        daily("a [1]"): IRREGULAR_CSV,
        daily("b"): make_csv_bytes([]),
        daily("c"): b"",
    }
    zone = open_landing(spark, write(tmp_path, files))
    assert_same_rows(zone.lines().select("invoice_no", "description"), IRREGULAR_LINES)
    assert sorted(collect_rows(zone.headers())) == [
        (daily("a [1]"), ("Description", "Till", "InvoiceNo", "Description")),
        (daily("b"), tuple(HEADER_NAMES.values())),
        (daily("c"), ()),
    ]


@pytest.mark.parametrize("chunk_bytes", [1, 7])
def test_chunked_read_of_malformed_csv_matches_unchunked(
    spark, tmp_path, monkeypatch, chunk_bytes
):
    rng = Random(3)
    header = '\ufeff\n"Till\nNo",Description,Country\n'
    # Random file bodies with many unescaped and unclosed quotes.
    bodies = ["".join(rng.choices('"",,\n\n\raaé\ufeff', k=n)) for n in range(120)]
    files = {daily(f"s{n}"): (header + text).encode() for n, text in enumerate(bodies)}
    source = write_archive(tmp_path, files)
    unchunked_rows = collect_rows(read_landing(spark, source))
    monkeypatch.setattr(shop_csv, "CHUNK_BYTES", chunk_bytes)
    assert any(row[4] for row in unchunked_rows)
    assert_same_rows(read_landing(spark, source), unchunked_rows)


@pytest.mark.parametrize("odd_field", ['7" FRAME', '"never closed'])
def test_unbalanced_quote_does_not_create_oversized_chunk(
    spark, tmp_path, monkeypatch, odd_field
):
    monkeypatch.setattr(shop_csv, "CHUNK_BYTES", 100)
    text = f"Description\n{odd_field}\n" + "MUG\n" * 1000
    files = Files.at(spark, write_folder(tmp_path, {"a.csv": text.encode()}))
    chunks = [
        row.text for row in shop_csv.read_chunks(files).orderBy("offset").collect()
    ]
    assert "".join(chunks) == text
    assert max(map(len, chunks)) < 110


def test_sample_files_match_stdlib_csv_parser(spark, medium_dir):
    zone = open_landing(spark, f"{medium_dir}/landing_files.parquet")
    paths = {row.file_path for row in zone.daily_files().collect()}
    expected = [
        (file["file_path"], *row.values())
        for file in read_table_rows(medium_dir, "landing_files")
        if file["file_path"] in paths
        for row in by_hand.parse_csv_lines(file["file_bytes"])
    ]
    assert expected
    assert_same_rows(zone.lines().drop("file_date"), expected)


@pytest.mark.parametrize("chunk_bytes", [1000, 10**9])
def test_read_preserves_special_characters(spark, tmp_path, monkeypatch, chunk_bytes):
    monkeypatch.setattr(shop_csv, "CHUNK_BYTES", chunk_bytes)
    fields = ("description", "country")
    lines_df = read_landing(
        spark,
        write_folder(tmp_path, {daily("a"): make_csv_bytes(ADVERSARIAL_LINES, fields)}),
    )
    assert_same_rows(
        lines_df.select(*fields),
        [[row[f] or None for f in fields] for row in ADVERSARIAL_LINES],
    )


def test_write_preserves_special_characters(spark, tmp_path):
    lines_df = create_raw_df(spark, ADVERSARIAL_LINES)
    root = str(tmp_path)
    write_daily_csv(lines_df, root)
    write_master_csv(lines_df, root, "countries")
    assert_same_rows(
        read_landing(spark, root).select("description", "country"),
        [
            (row["description"] or None, row["country"] or None)
            for row in ADVERSARIAL_LINES
        ],
    )
    assert_same_rows(
        read_master_csv(spark, root, "countries"), lines_df.select("country")
    )


def test_daily_files_require_exact_path_match(spark, tmp_path):
    valid_paths = [daily("a b+c%41"), daily("empty", "2012-02-29")]
    ignored_paths = [
        daily("a", "2011-02-29"),
        daily("a/old"),
        daily("a") + ".bak",
        "a/products.csv",
    ]
    files = {
        **dict.fromkeys(
            [*valid_paths, *ignored_paths], make_csv_bytes([make_raw_line()])
        ),
        valid_paths[1]: b"",
    }
    daily_files_df = open_landing(spark, write_folder(tmp_path, files)).daily_files()
    assert sorted(row.file_path for row in daily_files_df.collect()) == valid_paths


@pytest.mark.parametrize("write", [write_folder, write_archive])
def test_reads_all_shops_despite_special_names_and_unrelated_files(
    spark, tmp_path, write
):
    shops = ["a", "_a", ".a", "transactions", "k=v"]
    unrelated_paths = [
        "readme.txt",
        "transactions_2010-12-01.csv",
        "landing_date=2010-12-01/part-0.csv",
    ]
    paths = [*map(daily, shops), *(f"transactions/{path}" for path in unrelated_paths)]
    source = write(tmp_path, dict.fromkeys(paths, make_csv_bytes([make_raw_line()])))
    for lines_df in (
        read_landing(spark, source),
        read_day(spark, source, date(2010, 12, 1)),
    ):
        assert_same_rows(
            lines_df.select("file_path"), [(daily(shop),) for shop in shops]
        )


def test_read_day_prunes_other_archive_partitions(spark, tmp_path):
    archive = tmp_path / "files.parquet"
    write_archive(
        archive / "file_date=2010-12-01",
        {daily("a"): make_csv_bytes([make_raw_line()])},
    )
    (archive / "file_date=2010-12-02").mkdir()
    (archive / "file_date=2010-12-02/files.parquet").write_text(
        "made up, and no Parquet"
    )
    assert read_day(spark, str(archive), date(2010, 12, 1)).count() == 1


def test_one_shop_can_be_read_from_its_own_folder(spark, tmp_path):
    folder = write_folder(
        tmp_path,
        {daily(shop): make_csv_bytes([make_raw_line()]) for shop in ("a{1}", "b")},
    )
    lines_df = read_day(spark, Landing(f"{folder}/a{{1}}", "shop"), date(2010, 12, 1))
    assert collect_rows(lines_df.select("file_path")) == [(daily("a{1}"),)]


@pytest.mark.parametrize("write", [write_folder, write_archive])
def test_read_day_raises_when_date_has_no_file(spark, tmp_path, write):
    with pytest.raises(FileNotFoundError, match="2010-12-02"):
        read_day(spark, write(tmp_path, {daily("a"): b""}), date(2010, 12, 2))


@pytest.mark.parametrize("max_named", [0, 10])
def test_landing_zone_filters_by_file_path(spark, tmp_path, monkeypatch, max_named):
    monkeypatch.setattr(landing, "MAX_NAMED_FILES", max_named)
    files = {
        daily(shop): make_csv_bytes([make_raw_line(country=shop)])
        for shop in ("it's", "b")
    }
    zone = open_landing(spark, write_archive(tmp_path, files))
    paths_df = spark.createDataFrame(
        [(daily("it's"),)] * 2 + [(None,)], "file_path string"
    )
    assert collect_rows(zone.only(paths_df).lines().select("country")) == [("it's",)]
    assert collect_rows(zone.without(paths_df).lines().select("country")) == [("b",)]


def test_daily_write_overwrites_only_incoming_date_partitions(spark, tmp_path):
    first_batch = [
        make_raw_line(invoice_no="old", invoice_ts=day)
        for day in ("2010-12-01", "2010-12-02")
    ]
    second_batch = [
        make_raw_line(invoice_no="new", invoice_ts=day)
        for day in ("2010-12-02", "unknown")
    ]
    assert write_daily_csv(create_raw_df(spark, first_batch), str(tmp_path)) == 2
    assert write_daily_csv(create_raw_df(spark, second_batch), str(tmp_path)) == 1
    stored_df = read_landing(spark, str(tmp_path))
    assert stored_df.columns == ["file_path", "file_date", *RAW_FIELDS]
    assert sorted(collect_rows(stored_df.select("file_date", "invoice_no"))) == [
        (date(2010, 12, 1), "old"),
        (date(2010, 12, 2), "new"),
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_master_is_sorted_lexicographically_across_part_files(spark, tmp_path):
    codes = ["1000", "10A", "950", "a", "É", None]
    entries_df = create_raw_df(
        spark, [make_raw_line(stock_code=code) for code in reversed(codes)]
    )
    write_master_csv(entries_df, str(tmp_path), "products")
    parts = sorted((tmp_path / "products").glob("part-*.csv"))
    written_codes = [
        row["stock_code"]
        for part in parts
        for row in by_hand.parse_csv_lines(part.read_bytes())
    ]
    assert len(parts) > 1
    assert written_codes == codes


@pytest.mark.parametrize("countries", [[], ["", " a ", '"', "'", "NA", "x\ny", None]])
def test_master_text_round_trips_through_stdlib_csv_reader(spark, tmp_path, countries):
    lines_df = create_raw_df(
        spark, [make_raw_line(country=country) for country in countries]
    )
    write_master_csv(lines_df, str(tmp_path), "countries")
    (part,) = (tmp_path / "countries").glob("part-*.csv")
    records = list(csv.reader(io.StringIO(part.read_text())))
    assert records == [["Country"], *([] if c is None else [c] for c in countries)]


def test_in_place_master_merge_is_idempotent(spark, tmp_path):
    root = str(tmp_path)
    names = ("products", "countries")
    for name in names:
        write_master_csv(create_raw_df(spark, [make_raw_line()]), root, name)
    lines_df = create_raw_df(
        spark, [make_raw_line(country=None), make_raw_line(country="")]
    )
    for status in ("added", "seen"):
        master_dfs = [read_master_csv(spark, root, name) for name in names]
        assert_same_rows(
            merge_master_lists(lines_df, *master_dfs, root).select("entry", "status"),
            [("10A", "seen"), ("France", "unseen"), (None, status), ("", status)],
        )


@pytest.mark.parametrize("write", [write_folder, write_archive])
def test_publishing_copies_bytes_and_reports_missing_masters(
    spark, tmp_path, caplog, write
):
    files = {
        daily("a b"): IRREGULAR_CSV,
        daily("a b", "2010-12-02"): b"",
        "a b/products.csv": b"\xff",
    }
    source = write(tmp_path, {**files, "a b/notes.txt": b"x"})
    target = tmp_path / "published"
    for _ in range(2):
        manifest_df = publish_landing_zone(spark, source, str(target))
        copies = filter(Path.is_file, (target / "raw").rglob("*"))
        assert {
            str(c.relative_to(target / "raw")): c.read_bytes() for c in copies
        } == files
    missing_df = manifest_df.where("status = 'missing'").select(
        "target_path", "size_bytes"
    )
    assert collect_rows(missing_df) == [("raw/a b/countries.csv", None)]
    assert (
        spark.read.json(f"{target}/errors").first().target_path
        == "raw/a b/countries.csv"
    )
    assert "raw/a b/countries.csv" in caplog.text


def test_republishing_partition_with_fewer_part_files_leaves_no_duplicates(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    target = tmp_path / "published"
    lines_df = create_raw_df(spark, [make_raw_line()])
    period = Period.of("2010-12-01", "2010-12-02")
    for extra_parts in (2, 0):
        prepare_landing(lines_df, str(landing_dir), period)
        partition_dir = landing_dir / "transactions/landing_date=2010-12-01"
        for index in range(extra_parts):
            (partition_dir / f"part-9{index}.csv").write_bytes(
                make_csv_bytes([make_raw_line()], lineterminator="\n")
            )
        manifest_df = publish_landing_zone(spark, str(landing_dir), str(target))
        assert_same_rows(
            manifest_df.select("kind", "file_date", "size_bytes"),
            build_landing_manifest(spark, str(landing_dir), True).select(
                "kind", "file_date", "size_bytes"
            ),
        )
        copies = [
            (target / row.target_path).read_bytes() for row in manifest_df.collect()
        ]
        assert sorted(copies) == sorted(
            part.read_bytes() for part in landing_dir.rglob("part-*")
        )
        assert read_landing(spark, f"{target}/raw").count() == 1 + extra_parts


def test_manifest_reports_missing_masters_for_date_partitioned_layout(spark, tmp_path):
    write_daily_csv(create_raw_df(spark, [make_raw_line()]), str(tmp_path))
    missing_df = build_landing_manifest(spark, str(tmp_path)).where(
        F.isnull("size_bytes")
    )
    assert_same_rows(missing_df.select("file_path"), [("countries",), ("products",)])


def test_publishing_rejects_empty_target_path(spark, tmp_path):
    with pytest.raises(ValueError, match="target"):
        publish_landing_zone(spark, str(tmp_path), "")


def test_manifest_raises_when_required_master_is_missing(spark, tmp_path):
    source = write_folder(tmp_path, {daily("a"): b"x", "a/products.csv": b"x"})
    with pytest.raises(FileNotFoundError, match="a/countries.csv"):
        build_landing_manifest(spark, source, require_masters=True)
