"""Streaming tests for mid-batch failures, late duplicates and long-running queries."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tarmac.operators import joins
from tarmac.plans.bookings.round_trips import BOOK_ROUND_TRIPS
from tarmac.sources.folders import Folder
from tarmac.sources.schemas import TABLES
from tarmac.sources.store import Store
from tarmac.sources.tables import scan_table
from tarmac.streaming import demand
from tarmac.streaming.inboxes import Inbox
from tarmac.streaming.queries import (
    booking_rate_stream,
    search_bursts_stream,
    search_to_booking_stream,
)
from tarmac.streaming.sinks import UpsertTable, load_continuously
from tests.support import (
    assert_same_rows,
    get_static_broadcast_plans,
    collect_rows,
    select,
    write_tables,
)

DAY = date(2024, 3, 10)
NIGHT = datetime(2024, 3, 10, 1, 50)


class FailingPassengerStore(Store):
    def append_rows(self, table, rows, label):
        if table == "passengers":
            raise OSError("the disk is gone")
        super().append_rows(table, rows, label)


def append_to_inbox(spark, inbox_path, table, rows):
    spark.createDataFrame(rows, TABLES[table].ddl).coalesce(1).write.parquet(
        str(inbox_path), "append"
    )


def await_query(query):
    assert query.awaitTermination(timeout=300)


def test_partially_written_batch_is_recovered_exactly_once(spark, tmp_path):
    spark = spark.newSession()
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    input_dir = write_tables(
        tmp_path / "in",
        flight_schedules=[("OUT", "AAA", "BBB", 0), ("BACK", "BBB", "AAA", 0)],
        flights=[
            (code, DAY, "OUT" if code % 2 else "BACK", None, None)
            for code in (1, 2, 3, 4)
        ],
    )

    def make_request(request_id, outbound_code, return_code, cardholder):
        # The cardholder and passenger details are synthetic.
        return (
            request_id,
            outbound_code,
            NIGHT,
            return_code,
            "Card",
            cardholder,
            "Anna,P1,1,1",
        )

    def start_query(store):
        requests_df = Inbox(spark, str(tmp_path / "inbox"), "booking_requests").stream()
        return load_continuously(BOOK_ROUND_TRIPS, requests_df, store)

    append_to_inbox(
        spark,
        tmp_path / "inbox",
        "booking_requests",
        [make_request(1, 1, 2, "A"), make_request(2, 1, 4, "A")],
    )
    with pytest.raises(StreamingQueryException, match="the disk is gone"):
        await_query(
            start_query(
                FailingPassengerStore(spark, input_dir, str(tmp_path / "store"))
            )
        )

    # Request 1 is redelivered. Request 3 is rejected only because it duplicates a leg of rejected request 2.
    next_batch = [
        make_request(1, 1, 2, "A"),
        make_request(3, 3, 4, "A"),
        make_request(4, 3, 4, "B"),
    ]
    append_to_inbox(spark, tmp_path / "inbox", "booking_requests", next_batch)
    store = Store(spark, input_dir, str(tmp_path / "store"))
    await_query(start_query(store))

    bookings_df = store.bookings.select(
        "booking_number", "flight_code", "cardholders_name"
    )
    assert_same_rows(
        collect_rows(bookings_df), [(1, 1, "A"), (2, 2, "A"), (3, 3, "B"), (4, 4, "B")]
    )
    assert sorted(row.booking_number for row in collect_rows(store.passengers)) == [
        1,
        2,
        3,
        4,
    ]
    assert sorted(
        row.request_id for row in collect_rows(store.quarantine("book_round_trips"))
    ) == [2, 3]


def test_replay_into_same_store_is_idempotent(spark, folders, tmp_path):
    for _ in range(2):
        booking_rates = collect_rows(
            booking_rate_stream(spark, folders["messy"], str(tmp_path))
        )
        assert_same_rows(
            booking_rates, select(folders["messy"], "FROM booking_rate_stream")
        )


def test_late_search_in_live_inbox_merges_two_bursts(spread_spark, folders, tmp_path):
    def ingest_and_get_burst_sizes(*minute_offsets):
        searches = [
            (minute, "N1", DAY, 0, NIGHT + timedelta(minutes=minute))
            for minute in minute_offsets
        ]
        append_to_inbox(
            spread_spark,
            tmp_path / "inbox" / "seat_requests",
            "seat_requests",
            searches,
        )
        bursts_df = search_bursts_stream(
            spread_spark,
            folders["empty"],
            str(tmp_path / "store"),
            str(tmp_path / "inbox"),
        )
        return [row.search_count for row in sorted(collect_rows(bursts_df))]

    assert ingest_and_get_burst_sizes(0, 30, 46) == [1, 1, 1]
    assert ingest_and_get_burst_sizes(15, 30) == [3, 1]


def test_upserts_replace_keys_ignore_replays_and_survive_compaction(spark, tmp_path):
    table = UpsertTable(Folder(spark, str(tmp_path)), ["key"], compact_after=2)
    updates = [
        (0, "(1, 'a'), (1, 'b'), (2, 'c')"),
        (1, "(NULL, 'd')"),
        (2, "(1, 'e')"),
        (2, "(2, 'replayed')"),
        (3, "(NULL, 'f')"),
    ]
    for version, values in updates:
        table.upsert(
            spark.sql(
                f"SELECT CAST(key AS INT), value FROM VALUES {values} AS rows(key, value)"
            ),
            version,
        )
    assert_same_rows(collect_rows(table.read()), [(1, "e"), (2, "c"), (None, "f")])
    assert {file.split("/")[-2] for file in table.read().inputFiles()} == {
        "000000002-whole",
        "000000003-changes",
    }


def test_large_flight_lookup_is_not_broadcast_per_batch(spark, folders, monkeypatch):
    session = spark.newSession()
    broadcast_plans = []
    original_join = demand.searched_flights

    def record_broadcast_plans(searches_df, lookup_df):
        if lookup_df.sparkSession is session:
            broadcast_plans.append(
                get_static_broadcast_plans(
                    original_join(
                        scan_table(session, folders["messy"], "seat_requests"),
                        lookup_df,
                    )
                )
            )
        return original_join(searches_df, lookup_df)

    monkeypatch.setattr(demand, "searched_flights", record_broadcast_plans)
    monkeypatch.setattr(joins, "MOST_BROADCAST_ROWS", 5)
    matches = collect_rows(search_to_booking_stream(session, folders["messy"]))
    assert_same_rows(matches, select(folders["messy"], "FROM search_to_booking_stream"))
    assert broadcast_plans == [[]]
