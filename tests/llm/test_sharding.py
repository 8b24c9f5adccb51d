import zlib
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from lakekit.llm import jobs
from lakekit.llm.ranges import SKEW_FACTOR, RANGES_PER_TASK, OrderedRows
from lakekit.llm.sharding import assign_shards, record_size, text_key, write_shards
from tests.llm.odd_rows import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_query_plan

RECORDS_SCHEMA = "key long, doc_id long, size long"


def reference_shard_assignments(records: list[tuple], n_shards: int) -> list[tuple]:
    total_size = sum(size for *_, size in records)
    max_size = max(size for *_, size in records)
    assignments, offset, next_slot = [], 0, Counter()
    for _, members in groupby(sorted(records), key=lambda record: record[0]):
        group = list(members)
        for chunk in (
            [group]
            if sum(size for *_, size in group) <= max_size
            else [[record] for record in group]
        ):
            chunk_size = sum(size for *_, size in chunk)
            shard = (2 * offset + chunk_size) * n_shards // (2 * total_size)
            assignments += [
                (*record, shard, next_slot[shard] + i) for i, record in enumerate(chunk)
            ]
            offset, next_slot[shard] = offset + chunk_size, next_slot[shard] + len(
                chunk
            )
    return assignments


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(("n_shards", "n_partitions"), [(1, 2), (13, 5)])
def test_shards_match_global_sort_with_hot_keys_and_duplicates(
    frame, chance, n_shards, n_partitions
):
    records = [
        (chance.randrange(900), doc_id, int(chance.paretovariate(2) * 20))
        for doc_id in range(1500)
    ]
    records += [(400, doc_id, 30) for doc_id in range(1500, 2500)] + [(77, 5, 25)] * 600
    sharded_df = assign_shards(
        frame(RECORDS_SCHEMA, *records).repartition(n_partitions),
        n_shards,
        "size",
        "key",
    )
    assert sharded_df.collect() == reference_shard_assignments(records, n_shards)


def test_hot_key_with_small_rows_is_split_across_ranges(frame):
    df = frame(
        RECORDS_SCHEMA,
        *[(1, None, 1)] * 1000,
        *((key, key, 500) for key in range(2, 2000)),
    )
    ranges = OrderedRows(df, *map(col, df.columns)).ranges()
    assert sum(row_range.n_rows for row_range in ranges) == 2998
    assert max(row_range.n_rows for row_range in ranges) <= SKEW_FACTOR * 2998 / (
        8 * RANGES_PER_TASK
    )


def test_edge_case_rows_get_slots_and_preserve_other_columns(frame):
    df = with_conflicting_columns(frame(DOCUMENTS_SCHEMA, *EDGE_CASE_DOCUMENTS))
    sharded_df = assign_shards(df, 40, record_size(), text_key())
    assert sorted(sharded_df.columns) == sorted(df.columns)
    assert_rows_equal(
        sharded_df.select("doc_id", "text", "range"),
        [(*row, "extra") for row in EDGE_CASE_DOCUMENTS],
    )
    assert_contiguous_slots(sharded_df.collect())
    assert sharded_df.filter("shard NOT BETWEEN 0 AND 39").isEmpty()


def test_null_keys_sort_last_and_null_sizes_count_as_one(frame):
    sharded_df = assign_shards(
        frame(RECORDS_SCHEMA, (None, 1, None), (5, None, 0), (5, 2, 1)),
        3,
        "size",
        "key",
    )
    assert_rows_equal(sharded_df.select("doc_id", "shard"), [(2, 0), (None, 1), (1, 2)])


def test_assign_shards_accepts_empty_input_and_rejects_zero_shards(frame):
    assert assign_shards(frame(RECORDS_SCHEMA), 4, "size", "key").collect() == []
    with pytest.raises(ValueError):
        assign_shards(frame(RECORDS_SCHEMA), 0, "size", "key")


def test_written_shards_contain_all_documents(spark, frame, tmp_path):
    documents = [(doc_id, f"text {doc_id}") for doc_id in range(100)] + [(None, None)]
    write_shards(frame(DOCUMENTS_SCHEMA, *documents), str(tmp_path / "shards"), 4)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows_equal(written_df.select("doc_id", "text"), documents)
    assert len(list(tmp_path.glob("shards/shard=*"))) == 4


def test_corpus_is_sharded_evenly_without_python_udfs(spark, data_dir, corpus):
    sharded_df = jobs.plan_shards(spark, data_dir)
    rows = sharded_df.collect()
    shard_sizes = Counter()
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in corpus.items()
    ]
    assert_rows_equal([row[:3] for row in rows], expected)
    for row in rows:
        shard_sizes[row.shard] += row.size
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 40)
        <= max(row.size for row in rows)
        for shard in range(40)
    )
    assert_contiguous_slots(rows)
    assert not any(
        keyword in get_query_plan(sharded_df)
        for keyword in ("Python", "Arrow", "SinglePartition")
    )
