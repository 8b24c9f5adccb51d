"""Test the invariants of jobs whose output is not fully specified, such as estimates, samples and file names."""

import math
import re
from bisect import bisect_left, bisect_right

import pyarrow.parquet as pq

from lakekit.jobs import directories, profiling, snapshots, tables
from lakekit.jobs.expected import load_expected_sql
from tests.support import assert_rows_equal, to_multiset, query_duckdb


def is_close(estimate: int, truth: int) -> bool:
    return abs(estimate - truth) <= (max(0.05 * truth, 2) if truth else 0)


def test_describe_dataset_covers_every_column(spark, awkward_dir):
    expected = []
    for name in [*profiling.LINKED_TABLES, "crm_leads"]:
        table = pq.read_table(f"{awkward_dir}/{name}.parquet")
        for field, values in zip(table.schema, table.columns):
            is_numeric = str(field.type).startswith(("int", "double", "decimal"))
            numbers = (
                [float(v) for v in values.drop_null().to_pylist() if not math.isnan(v)]
                if is_numeric
                else []
            )
            bounds = min(numbers, default=None), max(numbers, default=None)
            expected.append((name, field.name, len(table), values.null_count, *bounds))
    assert_rows_equal(
        profiling.describe_dataset(spark, awkward_dir).drop("data_type"), expected
    )


def test_cardinality_estimates_are_within_tolerance(spark, data_dir):
    estimates = profiling.approx_column_cardinality(spark, data_dir).collect()
    assert {"address", "tags"}.isdisjoint(row.column_name for row in estimates)
    for table, column, n_non_null, estimate in estimates:
        values = pq.read_table(f"{data_dir}/{table}.parquet")[column].drop_null()
        assert n_non_null == len(values)
        assert is_close(estimate, len(values.unique()))


def test_quantile_estimates_are_within_rank_tolerance(spark, data_dir):
    amounts_sql = "SELECT store_code, list(amount ORDER BY amount) FROM crm_purchases WHERE amount IS NOT NULL GROUP BY 1"
    amounts_by_store = dict(
        zip(*query_duckdb(data_dir, amounts_sql).to_pydict().values())
    )
    for store, n, *estimates in profiling.approx_amount_quantiles(
        spark, data_dir
    ).collect():
        values = amounts_by_store.pop(store)
        assert n == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert any(abs(rank - quantile * n) <= 0.002 * n + 1 for rank in ranks)
    assert not amounts_by_store


def test_heavy_hitters_include_all_frequent_keys_and_exclude_rare_keys(spark, data_dir):
    heavy_hitters = {
        row[:2]: row[2:]
        for row in profiling.approx_heavy_keys(spark, data_dir).collect()
    }
    for table in profiling.FACT_TABLES:
        counts = to_multiset(
            query_duckdb(
                data_dir, f"SELECT contact_id FROM {table} WHERE contact_id IS NOT NULL"
            )
        )
        for (contact_id,), n in counts.items():
            if (table, contact_id) in heavy_hitters:
                estimate, n_non_null = heavy_hitters.pop((table, contact_id))
                assert n_non_null == counts.total()
                assert n >= 0.005 * n_non_null >= abs(estimate - n)
            else:
                assert n < 0.01 * counts.total()
    assert not heavy_hitters


def test_daily_active_contact_estimates_are_within_tolerance(spark, awkward_dir):
    expected_sql = """
        SELECT day, [count(DISTINCT contact_id) FILTER (day - occurred_at::DATE < 1),
                     count(DISTINCT contact_id) FILTER (day - occurred_at::DATE < 7),
                     count(DISTINCT contact_id)]
        FROM (SELECT DATE '2024-01-01' + range::INT AS day FROM range(366))
        LEFT JOIN crm_interactions ON day - occurred_at::DATE BETWEEN 0 AND 29
        GROUP BY day
    """
    exact_counts = dict(
        zip(*query_duckdb(awkward_dir, expected_sql).to_pydict().values())
    )
    for day, *estimates in profiling.approx_rolling_active_contacts(
        spark, awkward_dir
    ).collect():
        assert all(map(is_close, estimates, exact_counts.pop(day)))
    assert not exact_counts
    assert_rows_equal(
        profiling.approx_rolling_active_contacts(spark, awkward_dir, year=2030).drop(
            "day"
        ),
        [(0, 0, 0)] * 365,
    )


def test_preview_is_subset_of_latest_snapshot(spark, data_dir):
    preview_df = snapshots.preview_latest_table(spark, data_dir)
    latest_snapshot = query_duckdb(
        data_dir, load_expected_sql()["latest_snapshot"]
    ).select(preview_df.columns)
    assert preview_df.count() == min(500, len(latest_snapshot))
    assert to_multiset(preview_df) <= to_multiset(latest_snapshot)


def test_downloads_preserve_all_purchase_rows(spark, awkward_dir):
    purchases = query_duckdb(awkward_dir, "FROM crm_purchases").select(
        tables.PURCHASE_COLUMNS
    )
    exported_df = tables.download_table_files(spark, awkward_dir)
    assert_rows_equal(exported_df.drop("export_file"), purchases)
    assert all(
        re.fullmatch(r"purchases\.\d+\.parquet", name)
        for (name,) in to_multiset(exported_df.select("export_file"))
    )
    indexed_df = tables.download_and_read_table(spark, awkward_dir)
    assert_rows_equal(
        indexed_df, purchases.add_column(0, "row_index", [range(len(purchases))])
    )


def test_typed_dataset_uses_inferred_types_without_data_loss(spark, data_dir):
    sql = load_expected_sql()
    expected_sql = f"""
        SELECT table_name, column_name, replace(data_type, 'timestamp', 'timestamp_ntz'), n_rows, n_rows - n_filled
        FROM ({sql["infer_file_schemas"]})
        JOIN ({sql["initialize_dataset"]}) USING (table_name, column_name)
    """
    profile_df = directories.initialize_typed_dataset(spark, data_dir)
    assert_rows_equal(
        profile_df.drop("min_value", "max_value"), query_duckdb(data_dir, expected_sql)
    )


# Reference queries for a subset of user tables, keyed by (user, table name) and written against the input tables.
USER_TABLES_SQL = {
    ("analyst_01", "strong_days"): """
        SELECT store_code, purchased_at::DATE, sum(greatest(amount, 0))::DECIMAL(22, 2) AS gross
        FROM crm_purchases JOIN crm_stores USING (store_code)
        WHERE store_format <> 'online' AND amount IS NOT NULL GROUP BY 1, 2 HAVING gross >= 150
    """,
    ("analyst_02", "till_days"): """
        SELECT purchased_at::DATE, count(DISTINCT contact_id), sum(amount)::DECIMAL(22, 2)
        FROM crm_purchases WHERE store_code = '000' AND amount > 0 GROUP BY 1
    """,
    ("analyst_03", "unlisted_senders"): """
        SELECT contact_id FROM support_tickets WHERE contact_id IS NOT NULL
        EXCEPT SELECT contact_id FROM contact_snapshots WHERE snapshot_date >= '2024-12-01'
    """,
    ("analyst_03", "desk_notes"): """
        SELECT coalesce(queue_name, '--'), count(*) - count(closed_at) AS n_open,
               if(100 * n_open > 9 * count(*), 'débordé', 'à jour')
        FROM support_tickets GROUP BY 1
    """,
}
