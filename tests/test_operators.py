"""Test skew-safe operators against plain Python, using low thresholds to exercise the large-data code paths."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from lakekit.crm import journeys
from lakekit.operators import components
from lakekit.operators.companions import top_cooccurring_items
from lakekit.operators.components import connected_components
from lakekit.operators.hierarchy import find_roots, roll_up_hierarchy
from lakekit.operators.joins import lookup_join
from lakekit.operators.ranking import (
    latest_per_key,
    with_global_row_number,
    top_per_group,
    with_quantile_scores,
)
from lakekit.operators.similarity import find_near_duplicates
from lakekit.operators.timelines import activity_spans, lookback_join, sessionize
from lakekit.scratch import materialize
from lakekit.session import using_settings
from tests.support import assert_rows_equal, get_query_plan

START = datetime(2024, 1, 1)
INTERACTIONS_SCHEMA = (
    "interaction_id long, contact_id long, occurred_at timestamp_ntz, activity string"
)


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large inputs."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with using_settings(spark, settings):
        yield


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(frame, chance, how):
    keys = [chance.choice([1, 1, 2, None, chance.randrange(50)]) for _ in range(400)]
    df = frame("key int, n int", *((key, n // 2) for n, key in enumerate(keys)))
    lookup_df = frame(
        "key long, name string",
        (1, "a"),
        (1, "b"),
        (None, "c"),
        *((key, "d") for key in range(20, 60)),
    )
    assert_rows_equal(
        lookup_join(df, lookup_df, ["key"], how, hot_rows=10),
        df.join(lookup_df, "key", how),
    )


def test_lookup_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(30_000).selectExpr("if(id < 15000, 0, id) AS key", "id")
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"], hot_rows=200)
    partition_sizes = (
        joined_df.groupBy(spark_partition_id()).agg(F.count("count")).collect()
    )
    assert max(size for _, size in partition_sizes) < 0.25 * 30_000


def test_latest_and_top_rows_are_selected_before_shuffle(spark):
    df = spark.range(100).selectExpr("id div 50 AS key", "id")
    assert "partial_max_by" in get_query_plan(latest_per_key(df, ["key"], ["id"]))
    assert "row_number(), 3, Partial" in get_query_plan(
        top_per_group(df, ["key"], ["id"], 3)
    )
    with using_settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "1"}):
        assert_rows_equal(
            top_per_group(df, ["key"], [desc("id")], 2),
            [(0, 49, 1), (0, 48, 2), (1, 99, 1), (1, 98, 2)],
        )


def test_global_row_number_avoids_single_partition(frame, chance):
    rows = [
        (chance.choice(["hot", "hot", "a", "z"]), n)
        for n in chance.sample(range(10_000), 500)
    ]
    numbered_df = with_global_row_number(
        frame("file string, n int", *rows), ["file", "n"], "place"
    )
    assert_rows_equal(
        numbered_df, [(*row, row_number) for row_number, row in enumerate(sorted(rows))]
    )
    assert "SinglePartition" not in get_query_plan(numbered_df)
    assert with_global_row_number(frame("n int"), ["n"], "place").isEmpty()


@pytest.mark.parametrize("size", [0, 1, 203])
def test_quantile_scores_count_strictly_smaller_rows(frame, chance, size):
    rows = [
        (chance.choice([0, chance.randrange(40)]), chance.randrange(-500, 500))
        for _ in range(size)
    ]
    scored_df = with_quantile_scores(
        frame("a int, b long", *rows), {"x": col("a"), "y": col("b")}, 5
    )
    expected = [
        (
            *row,
            *(1 + 5 * sum(other[i] < row[i] for other in rows) // size for i in (0, 1)),
        )
        for row in rows
    ]
    assert_rows_equal(scored_df, expected)


def test_sessionize_splits_only_when_gap_is_exceeded(frame, chance):
    gap = timedelta(minutes=30)
    events = [
        (chance.randrange(3), START + timedelta(minutes=10 * chance.randrange(300)), n)
        for n in range(400)
    ]
    sessions_by_key = defaultdict(list)
    for key, ts, n in sorted(events):
        if not sessions_by_key[key] or ts - sessions_by_key[key][-1][-1][0] > gap:
            sessions_by_key[key].append([])
        sessions_by_key[key][-1].append((ts, n))
    result_df = sessionize(
        frame("key int, at timestamp_ntz, n int", *events), ["key"], "at", gap, ["n"]
    )
    assert_rows_equal(
        result_df.select(
            "key",
            "session_no",
            "started_at",
            "first_event.n",
            "ended_at",
            "last_event.n",
            "n_events",
        ),
        [
            (key, i, *session[0], *session[-1], len(session))
            for key, sessions in sessions_by_key.items()
            for i, session in enumerate(sessions, 1)
        ],
    )


def test_sessions_shuffle_interactions_once_then_only_spans(frame):
    plan = get_query_plan(
        journeys.sessions(
            materialize(frame(INTERACTIONS_SCHEMA, (1, 1, START, "view")))
        )
    )
    shuffles = [node for node in plan.split("\n\n") if ") Exchange\n" in node]
    assert ["interaction_id" in node for node in shuffles] == [True, False]


def test_sessions_drop_duplicates_but_keep_distinct_rows_with_same_id(frame):
    at_gap_limit = START + timedelta(minutes=30)
    past_gap_limit = START + timedelta(minutes=60, microseconds=1)
    rows = [
        (2, 1, START, "cart"),
        (1, 1, START, "view"),
        (3, 1, at_gap_limit, None),
        (3, 1, past_gap_limit, "click"),
        (4, 2, START, "view"),
        (4, 2, START, "cart"),
        (None, 2, START, None),
        (5, None, START, "view"),
        (6, 3, None, "view"),
    ]
    expected = [
        (1, 1, START, at_gap_limit, 3, "view", None),
        (1, 2, past_gap_limit, past_gap_limit, 1, "click", "click"),
        (2, 1, START, START, 3, None, "view"),
    ]
    assert_rows_equal(
        journeys.sessions(frame(INTERACTIONS_SCHEMA, *rows, *rows)), expected
    )
    assert_rows_equal(journeys.sessions(frame(INTERACTIONS_SCHEMA)), [])


def test_sessionize_counts_identical_events_without_deduplication_key(frame):
    events_df = frame(
        "key int, at timestamp_ntz, n int", (None, START, 1), (None, START, 1)
    )
    result_df = sessionize(events_df, ["key"], "at", timedelta(minutes=30), ["n"])
    assert_rows_equal(
        result_df.select("key", "n_events", "first_event.*", "last_event.*"),
        [(None, 2, START, 1, START, 1)],
    )


def test_activity_spans_deduplicate_hot_key_across_partitions(frame):
    rows = [(1, START + timedelta(minutes=5 * n), n) for n in range(2000)]
    events_df = frame("key int, at timestamp_ntz, n int", *rows, *rows)
    spans_df = activity_spans(
        events_df, ["key"], "at", timedelta(minutes=30), unique_by=["n"]
    )
    partition_sizes = [
        size
        for _, size in spans_df.groupBy(spark_partition_id()).sum("n_events").collect()
    ]
    assert sum(partition_sizes) == len(rows)
    assert max(partition_sizes) < 0.3 * len(rows)


@pytest.mark.parametrize("hot_rows", [100, 10_000])
def test_lookback_join_includes_both_window_bounds(frame, chance, hot_rows):
    def generate_rows(count: int) -> list[tuple]:
        timestamps = [
            None,
            *(
                START + timedelta(minutes=20 * step, seconds=s)
                for step in range(40)
                for s in (0, 1)
            ),
        ]
        return [
            (chance.choice([1, 1, 1, 2, 3, None]), chance.choice(timestamps), n)
            for n in range(count)
        ]

    def get_window_events(key: int, probe_ts: datetime) -> list[tuple]:
        key_events = [
            (ts, n)
            for event_key, ts, n in events
            if key and probe_ts and ts and event_key == key
        ]
        return sorted(
            (ts, n) for ts, n in key_events if probe_ts - lookback <= ts <= probe_ts
        )

    lookback = timedelta(hours=3)
    probes = generate_rows(200)
    events = generate_rows(200)
    schema = "key int, at timestamp_ntz, n int"
    result_df = lookback_join(
        frame(schema, *probes),
        frame(schema, *events),
        "key",
        "at",
        "at",
        lookback,
        hot_rows,
    )
    expected = [
        (
            n,
            len(matches := get_window_events(key, ts)),
            matches[-1][1] if matches else None,
        )
        for key, ts, n in probes
    ]
    assert_rows_equal(result_df.select("n", "n_events", "last_event.n"), expected)


def test_connected_components_handles_long_chains_and_hubs(frame, chance):
    ids = chance.sample(range(-1000, 1000), 700)
    edges = [*zip(ids[:300], ids[1:300]), *((ids[300], dst) for dst in ids[300:450])]
    edges += [tuple(chance.sample(ids[450:], 2)) for _ in range(120)]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        component_by_node.update(
            dict.fromkeys(
                merged := component_by_node[src] | component_by_node[dst], merged
            )
        )
    result_df = connected_components(frame("a long, b long", *edges))
    assert_rows_equal(
        result_df,
        [
            (node, min(members), len(members))
            for node, members in component_by_node.items()
        ],
    )


def test_connected_components_contracts_hub_in_one_distributed_pass(frame, monkeypatch):
    plans = []
    monkeypatch.setattr(
        components,
        "materialize",
        lambda df: plans.append(get_query_plan(df)) or materialize(df),
    )
    result_df = connected_components(
        frame("a long, b long", *((7, leaf) for leaf in range(500)))
    )
    assert_rows_equal(result_df.select("component", "size").distinct(), [(0, 500)])
    assert len(plans) == 1 and "SinglePartition" not in plans[0]


def test_connected_components_ignores_self_loops(frame):
    assert connected_components(frame("a long, b long", (1, 1))).isEmpty()


def test_hierarchy_operators_handle_chains_cycles_and_orphans(frame, chance):
    parents = {
        node: chance.choice([None, 999, *chance.choices(range(80), k=15)])
        for node in range(80)
    }
    cycle = chance.sample(range(100, 111), 11)
    parents |= dict(zip(cycle, [*cycle[1:], cycle[0]])) | {
        node: node - 1 for node in range(111, 120)
    }
    parents |= {200: None} | {node: node - 1 for node in range(201, 218)}
    paths = {}
    for node in parents:
        paths[node] = [node]
        while (
            ancestor := parents[paths[node][-1]]
        ) in parents and ancestor not in paths[node]:
            paths[node].append(ancestor)

    def resolve_root(path: list[int]) -> tuple:
        if parents[path[-1]] in parents:
            return "loop", None, None
        return (
            "rooted" if parents[path[-1]] is None else "orphaned",
            path[-1],
            len(path) - 1,
        )

    nodes_df = frame(
        "id long, parent long, value long",
        *((node, parent, node) for node, parent in parents.items()),
    )
    subtrees = {
        node: [descendant for descendant, path in paths.items() if node in path]
        for node in parents
    }
    assert_rows_equal(
        find_roots(nodes_df, "id", "parent"),
        [(node, *resolve_root(path)) for node, path in paths.items()],
    )
    expected_rollup = [
        (node, node, len(subtree), sum(subtree)) for node, subtree in subtrees.items()
    ]
    assert_rows_equal(
        roll_up_hierarchy(nodes_df, "id", "parent", "value"), expected_rollup
    )


def test_near_duplicates_are_all_pairs_within_one_edit(frame, chance):
    def is_one_edit(a: str, b: str) -> bool:
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    rows = [
        (
            n,
            chance.choice("xxy"),
            "".join(chance.choices("ab🙂", k=chance.randrange(6))),
        )
        for n in range(150)
    ]
    expected = [
        (id_a, id_b, block_a, int(a != b))
        for (id_a, block_a, a), (id_b, block_b, b) in combinations(rows, 2)
        if block_a == block_b and (a == b or is_one_edit(a, b))
    ]
    assert_rows_equal(
        find_near_duplicates(
            frame("n int, zip string, name string", *rows), "n", "zip", "name", 3
        ),
        expected,
    )


@pytest.mark.parametrize("items_per_tile", [4, 1000])
def test_top_cooccurring_items_are_exact_for_any_tile_size(
    frame, chance, items_per_tile
):
    basket_sizes = [chance.randrange(10, 50) for _ in range(10)] + [
        chance.randrange(1, 4) for _ in range(30)
    ]
    baskets = [
        chance.sample([f"i{item}" for item in range(90)], size) for size in basket_sizes
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = []
    for item, n_buyers in Counter(
        item for basket in baskets for item in basket
    ).items():
        top_items = sorted(
            (-n, item_b)
            for (item_a, item_b), n in pair_counts.items()
            if item_a == item and n >= 2
        )[:3]
        expected += [
            (item, rank, item_b, -n, n_buyers)
            for rank, (n, item_b) in enumerate(top_items, 1)
        ]
    purchases = [
        (buyer, item) for buyer, basket in enumerate(baskets) for item in basket
    ]
    purchases_df = frame(
        "who int, what string", *purchases, *purchases[::5], (None, "i1"), (1, None)
    )
    assert_rows_equal(
        top_cooccurring_items(purchases_df, "who", "what", 3, 2, items_per_tile),
        expected,
    )
