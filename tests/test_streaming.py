"""Streaming output is independent of arrival order, micro-batch boundaries and restarts."""

import json
from random import Random

import pytest

from tests import by_hand
from tests.building import (
    make_csv_bytes,
    daily,
    make_raw_line,
    make_sale,
    write_archive,
    write_folder,
    write_parquet,
)
from tests.comparing import assert_matches_sql, assert_same_rows, read_table_rows
from tests.shuffling import table_writes
from tests.stopping import BEFORE_DONE, stopped_after_overwrite, stopped_at
from tillbook.functions.dates import as_instant
from tillbook.jobs.derived import read_daily_summary
from tillbook.jobs.loading import read_load_history
from tillbook.operators.sales import day_totals
from tillbook.plans import streams
from tillbook.schema import (
    DELIVERED_LINES_SCHEMA,
    FACT_SCHEMA,
    RAW_FIELDS,
    TABLE_SCHEMAS,
)
from tillbook.sources import files
from tillbook.sources.tables import stream_parquet, stream_table
from tillbook.streaming import loading, marts, products, quality, visits, watch


@pytest.fixture
def feed(spark, odd_dir, tmp_path, warehouse):
    """Stream a table in random order as three micro-batches, injecting a failure in the second."""

    def run(table_name, start_query, inject_failure=lambda: stopped_at(BEFORE_DONE)):
        rows = read_table_rows(odd_dir, table_name)
        schema = TABLE_SCHEMAS[table_name]
        Random(2).shuffle(rows)
        source_dir = tmp_path / "arrivals.parquet"

        def process_batches(*batch_ids):
            for batch_id in batch_ids:
                write_parquet(
                    source_dir / f"{batch_id}.parquet", rows[batch_id::3], schema
                )
            start_query(
                stream_parquet(spark, str(source_dir), schema, 1), warehouse
            ).awaitTermination()

        process_batches(0)
        with inject_failure():
            process_batches(1)
        process_batches(2)

    return run


@pytest.fixture
def deliver(spark, tmp_path, warehouse):
    """Stream raw lines as one additional micro-batch and return the terminated query."""

    def run(start_query, file_name, rows):
        write_parquet(tmp_path / "lines" / file_name, rows, DELIVERED_LINES_SCHEMA)
        stream_df = stream_parquet(
            spark, str(tmp_path / "lines"), DELIVERED_LINES_SCHEMA
        )
        query = start_query(stream_df, warehouse)
        query.awaitTermination()
        return query

    return run


def test_file_loader_on_archive_matches_reference_sql(
    feed, odd_dir, tmp_path, warehouse
):
    source = str(tmp_path / "arrivals.parquet")
    feed("landing_files", lambda *_: loading.start_file_loader(source, warehouse))
    totals_df = day_totals(warehouse.fact_table().read())
    assert_matches_sql(totals_df, odd_dir, streams.STREAM_LOAD_FILES_SQL)


def test_file_loader_on_folder_loads_files_once_and_records_rejections(
    tmp_path, warehouse
):
    batches = [
        {
            daily("a b"): make_csv_bytes([make_raw_line(invoice_no="first")]),
            "a b/notes.txt": b"x",
        },
        {
            daily("c"): make_csv_bytes([make_raw_line(invoice_no="next")]),
            daily("d"): make_csv_bytes([make_raw_line(country="")]),
        },
        {},
    ]
    for batch in batches:
        loading.start_file_loader(
            write_folder(tmp_path, batch), warehouse
        ).awaitTermination()
    assert_same_rows(
        warehouse.fact_table().read().select("invoice_no"), [("first",), ("next",)]
    )
    assert_same_rows(
        read_load_history(warehouse).select("file_path", "status"),
        [(daily("a b"), "loaded"), (daily("c"), "loaded"), (daily("d"), "rejected")],
    )


def test_file_loader_loads_all_shops_without_listing_landing_zone_per_batch(
    tmp_path, warehouse, monkeypatch
):
    monkeypatch.delattr(files, "list_files")
    shops = ["a", "_a", ".a", "transactions", "k=v"]
    batch = {
        daily(shop): make_csv_bytes([make_raw_line(country=shop)]) for shop in shops
    }
    source = write_folder(tmp_path, {**batch, "transactions/readme.txt": b"x"})
    loading.start_file_loader(source, warehouse).awaitTermination()
    assert_same_rows(warehouse.fact_table().read().select("country"), zip(shops))


def test_late_line_updates_only_affected_summary_state_keys(deliver, warehouse):
    deliver(
        marts.start_daily_summary,
        "first",
        [make_raw_line(invoice_no=str(n)) for n in range(500)],
    )
    query = deliver(
        marts.start_daily_summary, "late", [make_raw_line(invoice_no="new")]
    )
    state_operators = query.recentProgress[0].stateOperators
    assert [operator.numRowsUpdated for operator in state_operators] == [1, 1]
    assert all(
        "rocksdbGetCount" in operator.customMetrics for operator in state_operators
    )
    assert read_daily_summary(warehouse, marts.MART_NAME).first()[2:] == (
        7515,
        3006,
        501,
        1,
    )


def test_redelivery_filter_deduplicates_with_one_shuffle_per_batch(
    deliver, warehouse, monkeypatch
):
    monkeypatch.setattr("tillbook.session.MAX_ROWS_PER_SLICE", 20, raising=False)
    initial_lines = [make_raw_line(line_no=n, customer_id=None) for n in range(30)]
    new_lines = [
        make_raw_line(line_no=1, customer_id=""),
        make_raw_line(line_no=30, customer_id=None),
    ]
    with table_writes() as writes:
        deliver(loading.start_redelivery_filter, "first", initial_lines * 2)
        deliver(
            loading.start_redelivery_filter, "again", initial_lines[:20] + new_lines * 2
        )
    actual_df = (
        loading.first_deliveries_table(warehouse).read().select(*make_raw_line())
    )
    assert_same_rows(
        actual_df, [tuple(row.values()) for row in initial_lines + new_lines]
    )
    assert [len(shuffles) for shuffles in writes] == [1, 1]


def test_product_master_appends_small_batches_and_compacts_on_large_ones(
    deliver, tmp_path, warehouse
):
    def ingest_and_list_files(file_name, codes):
        deliver(
            products.start_product_master,
            file_name,
            [make_raw_line(stock_code=str(n)) for n in codes],
        )
        return set((tmp_path / "warehouse/live_products").glob("layer=*/*.parquet"))

    initial_files = ingest_and_list_files("first", range(100))
    assert initial_files < ingest_and_list_files("small", [1])
    assert initial_files.isdisjoint(ingest_and_list_files("large", range(101)))
    counts_df = products.current_products(warehouse).groupBy("line_count").count()
    assert_same_rows(counts_df, [(1, 1), (2, 99), (3, 1)])


def test_load_watch_matches_requests_to_files_in_any_arrival_order(
    spark, tmp_path, warehouse
):
    tables = ("landing_files", "load_requests")

    def process_batch(file_name, shops, requests):
        write_archive(
            tmp_path / "landing_files.parquet",
            {daily(s): b"" for s in shops},
            file_name,
        )
        body = json.dumps({"date": "2010-12-01"})
        rows = [
            {
                "request_id": n,
                "received_at": as_instant(received_at),
                "shop": shop,
                "request_body": body,
            }
            for n, (shop, received_at) in enumerate(requests)
        ]
        write_parquet(
            tmp_path / "load_requests.parquet" / file_name,
            rows,
            TABLE_SCHEMAS[tables[1]],
        )
        stream_dfs = [stream_table(spark, str(tmp_path), table) for table in tables]
        watch.start_load_watch(*stream_dfs, warehouse).awaitTermination()

    before_landing = "2010-12-02"
    landed_at = "2010-12-03 06:00"
    after_landing = "2010-12-04"
    process_batch(
        "1",
        ["a", "d", "stray/x"],
        [("b", after_landing), ("c", before_landing), ("nobody", after_landing)],
    )
    with stopped_at(BEFORE_DONE):
        process_batch("2", ["b"], [("a", landed_at), ("a", before_landing)])
    process_batch("3", ["c"], [("b", landed_at)])
    first_request_at = as_instant(landed_at).replace(tzinfo=None)
    assert_same_rows(
        watch.file_statuses(warehouse),
        [
            (daily("a"), 1, 1, first_request_at, "once"),
            (daily("b"), 0, 2, first_request_at, "repeated"),
            (daily("c"), 1, 0, None, "too_early"),
            (daily("d"), 0, 0, None, "never_called"),
        ],
    )


def test_load_watch_counts_requests_per_file(spark, medium_dir):
    def parse_request_key(request):
        try:
            return request["shop"], str(json.loads(request["request_body"])["date"])
        except (KeyError, TypeError, ValueError):
            return None

    requests_by_key = by_hand.group_by(
        read_table_rows(medium_dir, "load_requests"), parse_request_key
    )
    expected = []
    for file in by_hand.daily_files(read_table_rows(medium_dir, "landing_files")):
        file_requests = requests_by_key.get((file["shop"], str(file["file_date"])), [])
        post_landing_times = [
            request["received_at"]
            for request in file_requests
            if request["received_at"] >= file["modified_at"]
        ]
        counts = len(file_requests) - len(post_landing_times), len(post_landing_times)
        expected.append(
            (file["file_path"], *counts, min(post_landing_times, default=None))
        )
    assert_same_rows(
        streams.stream_load_watch(spark, medium_dir).drop("status"), expected
    )


def test_daily_summary_matches_reference_sql(feed, odd_dir, warehouse):
    feed("invoice_lines", marts.start_daily_summary)
    actual_df = read_daily_summary(warehouse, marts.MART_NAME)
    assert_matches_sql(actual_df, odd_dir, streams.STREAM_DAILY_SUMMARY_SQL)


def test_quantity_overflow_nulls_only_affected_total(spark, tmp_path, warehouse):
    rows = [make_raw_line(quantity="9e18")] * 2 + [make_raw_line(country="Spain")]
    schema = DELIVERED_LINES_SCHEMA
    stream_df = stream_parquet(
        spark, write_parquet(tmp_path / "lines", rows, schema), schema
    )
    marts.start_daily_summary(stream_df, warehouse).awaitTermination()
    actual_df = read_daily_summary(warehouse, marts.MART_NAME)
    assert_same_rows(
        actual_df.select("country", "total_quantity"), [("France", None), ("Spain", 6)]
    )


def test_redelivery_filter_matches_reference_sql(feed, odd_dir, warehouse):
    feed("invoice_lines", loading.start_redelivery_filter)
    actual_df = loading.first_deliveries_table(warehouse).read()
    actual_df = actual_df.select("source_file", "file_date", "line_no", *RAW_FIELDS)
    assert_matches_sql(actual_df, odd_dir, streams.STREAM_DROP_REDELIVERIES_SQL)


def test_quality_monitor_matches_reference_sql(feed, odd_dir, warehouse):
    feed(
        "invoice_lines",
        quality.start_quality_monitor,
        inject_failure=stopped_after_overwrite,
    )
    actual_df = quality.hourly_quality_table(warehouse).read().drop("year")
    assert_matches_sql(actual_df, odd_dir, streams.STREAM_QUALITY_MONITOR_SQL)


def test_product_master_matches_reference_sql(feed, odd_dir, warehouse):
    feed("invoice_lines", products.start_product_master)
    actual_df = products.current_products(warehouse)
    assert_matches_sql(actual_df, odd_dir, streams.STREAM_PRODUCT_MASTER_SQL)


def test_customer_visits_match_reference_sql(feed, odd_dir, warehouse):
    feed("fact_lines", visits.start_customer_visits)
    actual_df = visits.visits_table(warehouse).read().drop("visit_date")
    assert_matches_sql(actual_df, odd_dir, streams.STREAM_CUSTOMER_VISITS_SQL)


def test_late_sale_merges_two_visits_across_midnight(spark, tmp_path, warehouse):
    def ingest_and_get_visit_sizes(file_name, *timestamps):
        write_parquet(
            tmp_path / "sales" / file_name,
            [make_sale(ts) for ts in timestamps],
            FACT_SCHEMA,
        )
        stream_df = stream_parquet(spark, str(tmp_path / "sales"), FACT_SCHEMA)
        visits.start_customer_visits(stream_df, warehouse).awaitTermination()
        return sorted(
            row.line_count for row in visits.visits_table(warehouse).read().collect()
        )

    timestamps = ("2010-12-01 23:20", "2010-12-02 00:20", "2010-12-02 00:50:00.000001")
    assert ingest_and_get_visit_sizes("first", *timestamps) == [1, 1, 1]
    assert ingest_and_get_visit_sizes("late", "2010-12-01 23:50") == [1, 3]
