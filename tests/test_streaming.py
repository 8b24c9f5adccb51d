"""Test edge cases at micro-batch boundaries, including batches rerun after a simulated crash before commit."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from lakekit import Table
from lakekit.session import using_settings
from lakekit.streaming import activity, landing
from lakekit.streaming.replay import Replay, replay_feeds
from lakekit.streaming.writers import append_stream
from tests.support import assert_rows_equal, get_recent_plans, local, get_query_plan

INTERACTIONS_SCHEMA = "interaction_id long, contact_id long, occurred_at timestamp_ntz, received_at timestamp_ntz"
MIDNIGHT = datetime(2024, 5, 1)


def hours_after_midnight(hours: float) -> datetime:
    return MIDNIGHT + timedelta(hours=hours)


@pytest.fixture(autouse=True)
def few_state_stores_and_a_zone_with_summer_time(spark):
    with using_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    ):
        yield


@pytest.fixture
def feed(frame):
    """Return a factory that builds a Replay from a schema and one list of rows per batch."""

    def build_feed(schema: str, *batches: list[tuple]) -> Replay:
        rows = [
            (*row, batch_id) for batch_id, batch in enumerate(batches) for row in batch
        ]
        return Replay(
            frame(f"{schema}, due int", *rows).coalesce(1), col("due"), len(batches)
        )

    return build_feed


def as_cart_events(df):
    return df.withColumns(
        {"channel": lit(None).cast("string"), "activity": lit("cart")}
    )


def replay_with_crashes(lake, start_queries, *feeds: Replay) -> None:
    def run_and_restart(*streams):
        first_run = start_queries(*streams)
        for query in (
            [first_run] if isinstance(first_run, StreamingQuery) else first_run
        ):
            query.awaitTermination()
        for commits_dir in local(lake.root).rglob("_progress/commits"):
            latest_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            for path in [
                commits_dir / str(latest_batch_id),
                *commits_dir.glob(f"*{latest_batch_id}.crc"),
            ]:
                path.unlink()
        return start_queries(*streams)

    replay_feeds(run_and_restart, *feeds)


def test_ordered_replay_delivers_each_row_once(lake, frame):
    df = frame(
        "at timestamp_ntz",
        [None],
        *([hours_after_midnight(hour)] for hour in (5, 1, 3, 3, 9, 7)),
    )
    table = lake.table("crm", "t")
    replay_feeds(lambda stream: append_stream(stream, table), Replay.in_order(df, "at"))
    assert [row.load_no for row in table.read().orderBy("at").collect()] == [
        0,
        0,
        0,
        0,
        1,
        2,
        2,
    ]


def test_running_query_processes_new_batches_without_restart(lake, feed):
    table = lake.table("crm", "t")
    numbers = feed("n int", [(1,)], [(2,)])
    query = append_stream(numbers.stream(), table, every="100 milliseconds")
    try:
        while numbers.deliver():
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(table.read().select("n"), [(1,), (2,)])


def test_ingest_deduplicates_across_batches(lake, feed):
    table = lake.table("crm", "t")
    events = feed(
        "id int, month string",
        [(1, "may"), (1, "may"), (2, None)],
        [(1, "may"), (2, None), (3, "may")],
    )
    replay_with_crashes(
        lake,
        lambda stream: landing.ingest_deduplicated(
            stream.drop("due"), table, "id", "month"
        ),
        events,
    )
    assert_rows_equal(table.read().select("id", "load_no"), [(1, 0), (2, 0), (3, 1)])


def test_ingest_scans_batch_once_for_bounds_and_once_for_write(spark, lake, feed):
    events = feed(
        "landed_id int, month string", [(1, "may")], [(1, "may"), (2, "june")]
    )
    replay_feeds(
        lambda stream: landing.ingest_deduplicated(
            stream.drop("due"), lake.table("crm", "t"), "landed_id", "month"
        ),
        events,
    )
    scan_plans = [
        plan
        for plan in get_recent_plans(spark)
        if "InMemoryTableScan" in plan and "landed_id" in plan
    ]
    assert ["WriteFiles" in plan for plan in scan_plans] == [True, False, True]


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_ingest_handles_empty_batches_null_keys_and_duplicate_ids_across_months(
    spark, lake, feed, broadcast_limit
):
    table = lake.table("crm", "t")
    events = feed(
        "id int, month string",
        [],
        [
            (9, "may"),
            (9, "june"),
            (10, "june"),
            (-3, None),
            (None, "may"),
            (None, "may"),
        ],
        [],
        [(None, "may")],
        [(9, "may"), (10, "may"), (-3, None), (4, "june"), (None, "july")],
    )
    with using_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        replay_feeds(
            lambda stream: landing.ingest_deduplicated(
                stream.drop("due"), table, "id", "month"
            ),
            events,
        )
    expected = [(9, 1), (10, 1), (-3, 1), (None, 1), (None, 3), (4, 4), (None, 4)]
    assert_rows_equal(table.read().select("id", "load_no"), expected)


def test_ingest_supports_stateful_streams(lake, feed):
    table = lake.table("crm", "t")
    events = feed(
        "id int, month string",
        [(1, "may"), (1, "may")],
        [(1, "may")],
        [(1, "may"), (2, "may")],
    )
    replay_feeds(
        lambda stream: landing.ingest_deduplicated(
            stream.drop("due").distinct(), table, "id", "month"
        ),
        events,
    )
    assert_rows_equal(table.read().select("id", "load_no"), [(1, 0), (2, 2)])


def test_small_batch_does_not_shuffle_existing_keys(spark, lake, feed, monkeypatch):
    plans, original_write_load = [], Table.write_load

    def capture_plan_and_write(table, df, *args):
        plans.append(get_query_plan(df))
        return original_write_load(table, df, *args)

    monkeypatch.setattr(Table, "write_load", capture_plan_and_write)
    events = feed(
        "id int, month string",
        [(event_id, "may") for event_id in range(5000)],
        [(7, "may")],
    )
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        replay_feeds(
            lambda stream: landing.ingest_deduplicated(
                stream.drop("due"), lake.table("crm", "t"), "id", "month"
            ),
            events,
        )
    assert (
        "BroadcastHashJoin LeftSemi" in plans[-1]
        and "LessThanOrEqual(id,7)" in plans[-1]
    )


def test_upsert_range_partitions_growing_table_and_rewrites_only_affected_partition(
    lake, feed
):
    table = lake.table("crm", "t")
    snapshot_date = MIDNIGHT.date()
    batches = (
        [(0, snapshot_date, 1)],
        [(key, snapshot_date, 1) for key in range(9000)],
        [(4000, snapshot_date, 2)],
    )
    snapshots = feed("id long, snapshot_date date, revision int", *batches)
    replay_with_crashes(
        lake,
        lambda stream: landing.upsert_latest(
            stream.drop("due"), table, "id", range_bytes=4000
        ),
        snapshots,
    )
    assert_rows_equal(
        table.read().select("id", "revision"),
        [(key, 1 + (key == 4000)) for key in range(9000)],
    )
    n_unchanged, n_rewritten = (
        n for _, n in Counter(table.version().writes.values()).most_common()
    )
    assert n_unchanged > 3 and n_rewritten == 1


def test_region_revenue_is_idempotent_on_batch_retry(lake, frame, feed):
    table = lake.table("crm", "t")
    stores_df = frame("store_code string, region_name string", ("007", "north"))
    purchases = feed(
        "purchased_at timestamp_ntz, store_code string, amount decimal(12,2)",
        [(hours_after_midnight(1), "007", Decimal(5)), (None, "7", None)],
        [(hours_after_midnight(2), "007", Decimal(-2)), (None, None, None)],
    )
    replay_with_crashes(
        lake,
        lambda stream: landing.track_region_revenue(stream, stores_df, table),
        purchases,
    )
    assert_rows_equal(
        table.read().drop("month"),
        [(date(2024, 5, 1), "north", 2, 3, -2), (None, None, 2, 0, 0)],
    )


def test_future_timestamps_do_not_cause_on_time_events_to_be_dropped(lake, feed):
    counts_table = lake.table("crm", "counts")
    quarantine_table = lake.table("crm", "set_aside")
    now = 24.9
    future_event = (1, 1, hours_after_midnight(now + 24), hours_after_midnight(now))
    interactions = feed(
        INTERACTIONS_SCHEMA,
        [future_event],
        [future_event],
        [
            (2, 1, hours_after_midnight(now - 24), hours_after_midnight(now)),
            (3, 1, hours_after_midnight(0), hours_after_midnight(now)),
        ],
    )
    replay_with_crashes(
        lake,
        lambda stream: activity.count_hourly(
            as_cart_events(stream), counts_table, quarantine_table
        ),
        interactions,
    )
    assert_rows_equal(
        counts_table.read().select("hour_start", "n_interactions"),
        [(hours_after_midnight(48), 1), (hours_after_midnight(0), 1)],
    )
    assert_rows_equal(quarantine_table.read().select("interaction_id"), [(3,)])


def test_late_event_merges_two_open_sessions(lake, feed):
    table = lake.table("crm", "t")
    interactions = feed(
        INTERACTIONS_SCHEMA,
        [
            (1, 1, hours_after_midnight(0), hours_after_midnight(0)),
            (2, 1, hours_after_midnight(1), hours_after_midnight(24.5)),
            (3, 2, hours_after_midnight(-1), hours_after_midnight(0)),
        ],
        [
            (2, 1, hours_after_midnight(1), hours_after_midnight(24.5)),
            (4, 1, hours_after_midnight(0.5), hours_after_midnight(24.5)),
        ],
    )
    gap = timedelta(minutes=30)
    replay_with_crashes(
        lake,
        lambda stream: activity.track_sessions(as_cart_events(stream), table, gap),
        interactions,
    )
    assert_rows_equal(
        table.read(),
        [
            (
                1,
                None,
                hours_after_midnight(0),
                hours_after_midnight(1),
                3,
                activity.OPEN_SENTINEL,
            ),
            (2, None, hours_after_midnight(-1), hours_after_midnight(-1), 1, 0),
        ],
    )


@pytest.mark.parametrize("purchases_come_first", [True, False])
def test_abandoned_cart_detection_is_independent_of_feed_arrival_order(
    lake, feed, purchases_come_first
):
    detector = activity.AbandonedCartDetector(
        lake.table("crm", "abandoned"), lake.table("crm", "waiting")
    )
    cart_rows = [
        (n, n, hours_after_midnight(0.5), hours_after_midnight(24.5))
        for n in (1, 2, 3, 4)
    ] + [(5, 5, hours_after_midnight(300), hours_after_midnight(300))]
    purchase_rows = [
        (1, hours_after_midnight(0.4)),
        (2, hours_after_midnight(0.5)),
        (3, hours_after_midnight(1.5)),
        (4, hours_after_midnight(1.6)),
        (9, hours_after_midnight(200)),
    ]
    batch_order = 1 if purchases_come_first else -1
    interactions = feed(INTERACTIONS_SCHEMA, *[[], cart_rows][::batch_order])
    purchases = feed(
        "contact_id long, purchased_at timestamp_ntz",
        *[purchase_rows, []][::batch_order],
    )
    replay_with_crashes(
        lake,
        lambda interaction_stream, purchase_stream: detector.start(
            as_cart_events(interaction_stream), purchase_stream
        ),
        interactions,
        purchases,
    )
    assert_rows_equal(detector.abandoned.read().select("interaction_id"), [(1,), (4,)])
    for _ in range(2):
        detector.finish()
    assert_rows_equal(
        detector.abandoned.read().select("interaction_id"), [(1,), (4,), (5,)]
    )
