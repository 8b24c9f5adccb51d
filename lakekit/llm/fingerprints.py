"""Document fingerprints based on polynomial prefix hashes.

The hash of a text's first n code points is the sum of (code point + 1) * BASE^position, modulo a prime. Any span's
hash can be derived from two prefix hashes, so spans are compared in constant time and the longest common extension
from any two offsets is found by binary search. The collision probability for spans of length n is about n / 2^61,
unless the input was crafted for this base; these are not cryptographic hashes.
"""

from bisect import bisect_left
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit, struct

from lakekit.functions.columns import as_column, column
from lakekit.llm.texts import apply_row_udf, whole_text, with_derived_columns

MODULUS = 2**61 - 1
BASE = 0x1B873593CC9E2D51

# Within a block, sums of code points times 31-bit halves of the powers fit in 64 bits, so they can be vectorized.
_BLOCK_SIZE = 4096
_POWERS = [pow(BASE, exponent, MODULUS) for exponent in range(_BLOCK_SIZE + 1)]
_POWER_HALVES = np.array(
    [divmod(power, 2**31) for power in _POWERS], np.uint64
).T.copy()


class PrefixHashes:
    """Precomputed hashes for all prefixes of a text."""

    def __init__(self, text: str):
        self.length = len(text)
        self._blocks: list[tuple[int, int, np.ndarray]] = []
        prefix_hash, scale = 0, 1
        for start in range(0, self.length + 1, _BLOCK_SIZE):
            code_points = np.frombuffer(
                text[start : start + _BLOCK_SIZE].encode("utf-32-le"), "<u4"
            ) + np.uint64(1)
            sums = np.zeros((2, len(code_points) + 1), np.uint64)
            np.cumsum(
                code_points * _POWER_HALVES[:, : len(code_points)],
                axis=1,
                out=sums[:, 1:],
            )
            self._blocks.append((prefix_hash, scale, sums))
            prefix_hash = (
                prefix_hash + scale * ((sums.item(0, -1) << 31) + sums.item(1, -1))
            ) % MODULUS
            scale = scale * _POWERS[_BLOCK_SIZE] % MODULUS

    def _prefix(self, length: int) -> int:
        prefix_hash, scale, sums = self._blocks[length // _BLOCK_SIZE]
        return prefix_hash + scale * (
            (sums.item(0, length % _BLOCK_SIZE) << 31)
            + sums.item(1, length % _BLOCK_SIZE)
        )

    def _power(self, exponent: int) -> int:
        return (
            self._blocks[exponent // _BLOCK_SIZE][1] * _POWERS[exponent % _BLOCK_SIZE]
        )

    @property
    def fingerprint(self) -> str:
        """The text's length and hash, as 24 hexadecimal digits."""
        return f"{self.length:08x}{self._prefix(self.length) % MODULUS:016x}"

    def span_equals(
        self, start: int, other: "PrefixHashes", other_start: int, length: int
    ) -> bool:
        """Return whether two spans contain the same text, or False if either is out of bounds."""
        if (
            min(
                start,
                other_start,
                length,
                self.length - start - length,
                other.length - other_start - length,
            )
            < 0
        ):
            return False
        span_hash = (self._prefix(start + length) - self._prefix(start)) * other._power(
            other_start
        )
        other_span_hash = (
            other._prefix(other_start + length) - other._prefix(other_start)
        ) * self._power(start)
        return (span_hash - other_span_hash) % MODULUS == 0

    def extension(self, start: int, other: "PrefixHashes", other_start: int) -> int:
        """Return the length, in code points, of the longest common prefix starting at the given offsets."""
        lengths = range(1, min(self.length - start, other.length - other_start) + 1)
        return bisect_left(
            lengths,
            True,
            key=lambda n: not self.span_equals(start, other, other_start, n),
        )

    def backward_extension(
        self, end: int, other: "PrefixHashes", other_end: int
    ) -> int:
        """Return the length, in code points, of the longest common suffix ending just before the given offsets."""
        lengths = range(1, min(end, other_end) + 1)
        return bisect_left(
            lengths,
            True,
            key=lambda n: not self.span_equals(end - n, other, other_end - n, n),
        )

    def likeness(self, other: "PrefixHashes") -> float:
        """Return the fraction of the longer text covered by a common prefix or suffix. Only equal texts score 1."""
        common_length = self.extension(0, other, 0) + self.backward_extension(
            self.length, other, other.length
        )
        max_length = max(self.length, other.length)
        return (
            min(common_length, self.length, other.length) / max_length
            if max_length
            else 1.0
        )


def fingerprint_texts(
    df: DataFrame,
    text: str = "text",
    versions: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Add a `fingerprint` of each full text and compare the text with other versions in the same row.

    For each name in `versions`, `<name>_fingerprint` is that version's fingerprint and `near_<name>` is its
    similarity to `text`, from 0 to 1. Null is treated as empty, and two empty texts score 1. Equal texts have equal
    fingerprints. All rows are preserved, including duplicates, and existing columns with the output names are
    replaced. No shuffle is required.
    """
    versions = dict(versions or {})

    def compare_versions(base_text: str, *version_texts: str) -> tuple:
        hashes = PrefixHashes(base_text)
        return hashes.fingerprint, [
            (other.fingerprint, hashes.likeness(other))
            for other in map(PrefixHashes, version_texts)
        ]

    def build_output_columns(result: Column) -> dict[str, Column]:
        output_cols = {"fingerprint": result["fingerprint"]}
        for index, name in enumerate(versions):
            version = result["versions"][index]
            output_cols |= {
                f"{name}_fingerprint": version["fingerprint"],
                f"near_{name}": version["likeness"],
            }
        return output_cols

    return_type = "struct<fingerprint: string, versions: array<struct<fingerprint: string, likeness: double>>>"
    return with_derived_columns(
        df,
        apply_row_udf(
            compare_versions,
            return_type,
            *map(whole_text, [column(text), *versions.values()]),
        ),
        build_output_columns,
    )


def compare_spans(
    text: Column | str, other: Column | str, spans: Column | str
) -> Column:
    """Compare any number of spans between two texts, computing their prefix hashes once per row.

    `spans` is an array of (start, start in `other`, length), in code points with zero-based offsets. Each entry
    produces a struct: whether the two spans are `equal`, and the longest common `extension` from their starts.
    Out-of-bounds spans are never equal, and an out-of-bounds start has extension 0. Null text is treated as empty.
    A null span, a span with a null field, or a null array produces null.
    """

    def compare_texts(
        left_text: str, right_text: str, queries: list[dict | None] | None
    ) -> list[tuple | None] | None:
        left = PrefixHashes(left_text)
        right = PrefixHashes(right_text)

        def compare_span(start: int, other_start: int, length: int) -> tuple[bool, int]:
            return left.span_equals(start, right, other_start, length), left.extension(
                start, right, other_start
            )

        return queries and [
            compare_span(**span) if span and None not in span.values() else None
            for span in queries
        ]

    typed_spans = as_column(spans).cast(
        "array<struct<start: long, other_start: long, length: long>>"
    )
    return_type = "array<struct<equal: boolean, extension: long>>"
    return apply_row_udf(
        compare_texts, return_type, whole_text(text), whole_text(other), typed_spans
    )


def longest_common_extension(
    text: Column | str,
    start: Column | str,
    other: Column | str,
    other_start: Column | str,
) -> Column:
    """Return the common prefix length, in code points, from the given offsets. See `compare_spans` for edge cases."""
    return compare_spans(text, other, array(struct(start, other_start, lit(0))))[0][
        "extension"
    ]
