import csv
import io
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, count, spark_partition_id, substring_index
from pyspark.sql.types import DataType

from lakekit import initialize_dataset
from lakekit.functions.parsing import parse_as
from lakekit.scratch import materialize
from lakekit.session import using_settings
from lakekit.sources.csv_records import (
    RECORDS_PER_CHUNK,
    read_csv_records,
    parse_csv_texts,
)
from lakekit.sources.inference import collect_columns
from tests.support import (
    assert_rows_equal,
    get_final_plan,
    get_query_plan,
    write_file_tree,
)


def generate_random_csv(seed: int, n_records: int) -> tuple[str, list[list[str]]]:
    """Return random CSV text consisting mostly of CSV special characters, along with the records it encodes."""
    rng = random.Random(seed)
    fragments = ['"', '""', ",", "\n", "\r\n", "\n\n", "\r", "\\", " ", "a", "é🙂"]
    records = [["h1", "h,2"]] + [
        [
            "".join(rng.choices(fragments, k=rng.randrange(5)))
            for _ in range(rng.randrange(1, 4))
        ]
        for _ in range(n_records)
    ]
    buffer = io.StringIO()
    buffer.write(rng.choice(["", "\ufeff"]))
    for record in records:
        buffer.write(rng.choice(["", "", "\n", "\r\n"]))
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        ).writerow(record)
    return buffer.getvalue(), records


def expected_numbered_records(files: dict) -> list[tuple]:
    return [
        (name, records[0], position, fields)
        for name, (_, records) in files.items()
        for position, fields in enumerate(records)
    ]


def test_parse_csv_texts_round_trips_records(frame):
    files = {
        seed: generate_random_csv(seed, size)
        for seed, size in enumerate([0, 1, 50, 50, 2 * RECORDS_PER_CHUNK])
    }
    texts_df = frame(
        "file int, file_text string",
        *((name, text) for name, (text, _) in files.items()),
    )
    records_df = parse_csv_texts(texts_df)
    assert_rows_equal(
        records_df.select("file", "header", "position", "fields"),
        expected_numbered_records(files),
    )


@pytest.mark.parametrize("lines_per_block", [1, 3, 1000])
def test_records_are_independent_of_split_and_block_boundaries(
    spark, tmp_path, monkeypatch, lines_per_block
):
    monkeypatch.setattr("lakekit.sources.csv_records.LINES_PER_BLOCK", lines_per_block)
    files = {
        f"{seed}.csv": generate_random_csv(seed, size)
        for seed, size in enumerate([0, 5, 200, 200, 300])
    }
    long_field = "line\n" * 400
    files["long.csv"] = f'h\n"{long_field}"\nlast', [["h"], [long_field], ["last"]]
    input_dir = write_file_tree(
        tmp_path, {name: text for name, (text, _) in files.items()}
    )
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        records_df = read_csv_records(spark, input_dir)
        file_name = substring_index("file_path", "/", -1)
        assert_rows_equal(
            records_df.select(file_name, "header", "position", "fields"),
            expected_numbered_records(files),
        )


def test_large_file_is_distributed_across_partitions(spark, tmp_path):
    input_dir = write_file_tree(tmp_path, {"t.csv": "h\n" + '"a\nb"\n' * 30_000})
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with using_settings(spark, large_input_conf):
        records_df = read_csv_records(spark, input_dir)
        partition_sizes = [
            size
            for _, size in records_df.groupBy(spark_partition_id())
            .agg(count("header"))
            .collect()
        ]
    assert sum(partition_sizes) == 30_001
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_reassembling_split_records_scans_text_once(spark, tmp_path, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(get_final_plan(df))
        return materialize(df)

    monkeypatch.setattr("lakekit.sources.csv_records.materialize", materialize_spy)
    input_dir = write_file_tree(tmp_path, {"t.csv": "h\n" + '"a\nb"\n' * 2000})
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        read_csv_records(spark, input_dir)
    assert (
        sum(
            "FileScan parquet" in line and "text#" in line
            for plan in plans
            for line in plan.splitlines()
        )
        == 1
    )


def test_directory_columns_are_inferred_without_reading_records(
    lake, tmp_path, monkeypatch
):
    plans = []

    def collect_columns_spy(columns_df, max_columns):
        plans.append(get_query_plan(columns_df))
        return collect_columns(columns_df, max_columns)

    monkeypatch.setattr(
        "lakekit.sources.directories.collect_columns", collect_columns_spy
    )
    input_dir = write_file_tree(
        tmp_path / "sent",
        {"t/1.csv": "a,b\n1,2\n1,2", "t/2.csv": "c,a\n3,", "t/3.csv": "d"},
    )
    df = initialize_dataset(lake, "crm", input_dir).tables["t"].read()
    assert df.columns == ["a", "c", "d", "b"]
    assert_rows_equal(
        df, [("1", None, None, "2"), ("1", None, None, "2"), (None, "3", None, None)]
    )
    assert "records:array" not in plans[0] and "Join" not in plans[0]


@pytest.mark.parametrize("lines_per_block", [1, 1000])
def test_each_file_has_one_header_row_even_if_empty(
    spark, tmp_path, monkeypatch, lines_per_block
):
    monkeypatch.setattr("lakekit.sources.csv_records.LINES_PER_BLOCK", lines_per_block)
    # Synthetic test files, including one with a deliberately unclosed quote.
    files = {
        "empty": "",
        "blank": "\ufeff\n\r\n",
        "bare": "a,b",
        "late": '\n\n"a\nb"\n1\n1',
        "open": '"a\n1',
    }
    records_df = read_csv_records(spark, write_file_tree(tmp_path, files))
    expected = [
        ("empty", None, 0, None, None),
        ("blank", None, 0, None, None),
        ("bare", ["a", "b"], 0, "a,b", ["a", "b"]),
        ("late", ["a\nb"], 0, '"a\nb"', ["a\nb"]),
        ("late", ["a\nb"], 1, "1", ["1"]),
        ("late", ["a\nb"], 2, "1", ["1"]),
        ("open", ["a\n1\n"], 0, '"a\n1\n', ["a\n1\n"]),
    ]
    file_name = substring_index("file_path", "/", -1)
    assert_rows_equal(
        records_df.select(file_name, "header", "position", "record", "fields"), expected
    )


def test_rejects_non_utf8_encoding(spark, tmp_path):
    (tmp_path / "t.csv").write_bytes("name\ncafé".encode("latin-1"))
    with pytest.raises(SparkRuntimeException, match="Not UTF-8 text: .*t.csv"):
        read_csv_records(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    ("data_type", "read", "refused"),
    [
        (
            "bigint",
            {"-12": -12, "007": 7},
            ["1.0", " 1", "1\n", "1e3", "9223372036854775808", "١"],
        ),
        (
            "decimal(4,2)",
            {"1": Decimal(1), "-99.99": Decimal("-99.99")},
            ["100", "1.234", "1.", "1,5"],
        ),
        ("double", {"1.5E-3": 0.0015, "-Infinity": float("-inf")}, ["1d", "0x1", ""]),
        ("boolean", {"TRUE": True, "false": False}, ["1", "yes", "t"]),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024", "2024-1-1", "2024-01-01 junk"],
        ),
        (
            "timestamp_ntz",
            {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)},
            ["2024-03-10", "2024-03-10 24:00:00"],
        ),
        ("array<int>", {"[1, null]": [1, None]}, ["[1", '{"a": 1}']),
        ("binary", {"AAE=": b"\0\1"}, ["!"]),
    ],
)
def test_parse_as_casts_only_strictly_formatted_values(frame, data_type, read, refused):
    expected = [*read.items(), *((text, None) for text in [*refused, None])]
    texts_df = frame("text string", *([text] for text, _ in expected))
    assert_rows_equal(
        texts_df.select("text", parse_as(col("text"), DataType.fromDDL(data_type))),
        expected,
    )
