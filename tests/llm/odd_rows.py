"""Synthetic edge-case documents for the tests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string"
LONG_TEXT = " ".join(f"wörd{i % 977} of" for i in range(40_000))

EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, "Two  Words"),
    (6, LONG_TEXT),
    (7, "The same row twice, in every column."),
    (7, "The same row twice, in every column."),
    (7, "One id with another text"),
    (None, "A text without an id"),
    (None, None),
    (-(2**63), "ÉCOLE İstanbul ΟΔΟΣ 東京 🙂 é \x00\x1c"),
    (2**63 - 1, "The same row twice, in every column."),
]

# Names that the operators use for their output and intermediate columns.
_CONFLICTING_COLUMN_NAMES = """
    bucket cells clique column_0 component_id copy count digest fingerprint group id identity ids kept label length
    member n_links n_tokens offset pii place predicted range rate score serial shard shuffle_key size slot start
    statistics task vector vertex weight width
""".split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns set to "extra" to test name collisions, including a dotted name and a duplicate name."""
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in [*_CONFLICTING_COLUMN_NAMES, "a.b", "twice", "twice"]
        ),
    )
