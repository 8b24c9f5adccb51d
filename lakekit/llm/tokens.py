"""Tokenizing on the map side, by looking pre-tokens up instead of encoding every occurrence.

A text's tokens are those of its pre-tokens (words, digits, runs of punctuation) in a row. Each distinct pre-token
of a batch is sought in two tiers: a broadcast hash table of the frequent ones, then a cache that each worker
fills as it encodes what both lack. No pre-token is shuffled. The tiers decide only speed: results are always
those of the tokenizer's own library.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from lakekit.functions.columns import column
from lakekit.llm.pre_tokens import encode_pieces, load_model, pre_tokenize
from lakekit.llm.texts import whole_text, with_derived_columns

DEFAULT_TOKENIZER = "word_bpe_49k.json"
TABLE_ENTRIES = 2**18
CACHE_ENTRIES = 2**19
# Longer pre-tokens are encoded whenever they occur, so both tiers have a bound in bytes.
MAX_ENTRY_BYTES = 48
SAMPLE_DOCUMENTS = 8192

_SLOTS_PER_ENTRY = 8
# For each sampled document, its task reports at most this many distinct pre-tokens.
_REPORTED_PER_DOCUMENT = 64


def get_tokenizer_path(name: str = DEFAULT_TOKENIZER, folder: str | None = None) -> str:
    """A tokenizer's file in `folder`, by default the one that the variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _unpack_token_ids(packed: list[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), np.frombuffer(b"".join(packed), np.int32)
    )


def _hash_to_slots(pieces: np.ndarray, n_slots: int) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh32_intdigest, pieces), np.int64, len(pieces)) & (
        n_slots - 1
    )


def _count_top_pre_tokens(
    model: SimpleNamespace, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen = pre_tokenize(model, batch.column(0)).flatten()
        counts = pc.value_counts(
            seen.filter(pc.less_equal(pc.binary_length(seen), MAX_ENTRY_BYTES))
        )
        ranked = pa.record_batch(counts.flatten(), ["piece", "n"]).sort_by(
            [("n", "descending")]
        )
        yield ranked[: _REPORTED_PER_DOCUMENT * len(batch)]


def _find_frequent_pre_tokens(
    model: SimpleNamespace, sample: DataFrame, n_entries: int
) -> list[bytes]:
    """The commonest pre-tokens of a column of texts, in order. Tasks count them, and only their reports are merged."""
    cutter = SimpleNamespace(**vars(model) | {"tokenizer": None})
    reports = sample.mapInArrow(
        partial(_count_top_pre_tokens, cutter), "piece binary, n long"
    ).toArrow()
    totals = reports.group_by("piece", use_threads=False).aggregate([("n", "sum")])
    return totals.sort_by([("n_sum", "descending")])["piece"][:n_entries].to_pylist()


def _build_lookup_table(tiers: SimpleNamespace, commonest: list[bytes]) -> None:
    """Each slot names one entry. Of two pre-tokens with one slot the more frequent has it, and the other is a miss."""
    pieces = [b"", *commonest]
    tiers.pieces, tiers.ids = pa.array(pieces, pa.binary()), _unpack_token_ids(
        encode_pieces(tiers, pieces)
    )
    tiers.lengths = tiers.ids.value_lengths().to_numpy().astype(np.uint16)
    tiers.slots = np.zeros(
        1 << (_SLOTS_PER_ENTRY * len(commonest) - 1).bit_length(), np.int32
    )
    taken, entries = np.unique(
        _hash_to_slots(pieces, len(tiers.slots)), return_index=True
    )
    tiers.slots[taken] = entries


def _encode_with_cache(tiers: SimpleNamespace, pieces: list[bytes]) -> pa.ListArray:
    """The ids of distinct pieces that the table lacks. A full cache forgets its older half."""
    cache = tiers.cache
    packed = list(map(cache.get, pieces))
    new = [place for place, ids in enumerate(packed) if ids is None]
    for place, ids in zip(new, encode_pieces(tiers, [pieces[place] for place in new])):
        packed[place] = ids
        if len(pieces[place]) <= MAX_ENTRY_BYTES:
            cache[pieces[place]] = ids
    if len(cache) > tiers.cache_entries:
        tiers.cache = dict(
            islice(cache.items(), len(cache) - tiers.cache_entries // 2, None)
        )
    return _unpack_token_ids(packed)


@dataclass(frozen=True)
class _EncodedBatch:
    """Texts as `entries`: places in the table, or after its end in `missed`. Text i has tokens ends[i] to ends[i+1]."""

    entries: np.ndarray
    missed: pa.ListArray
    ends: np.ndarray


@dataclass(frozen=True)
class TokenLookup:
    """A tokenizer with its two tiers, for use inside tasks.

    A worker unpacks the broadcast once and keeps it between tasks, and with it the cache that it has filled.
    """

    tiers: Broadcast
    vocabulary_size: int

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        tokenizer_file: str,
        text: str = "text",
        table_entries: int = TABLE_ENTRIES,
        cache_entries: int = CACHE_ENTRIES,
        sample_documents: int = SAMPLE_DOCUMENTS,
    ) -> "TokenLookup":
        """Load a tokenizer by `load_model`, and broadcast it with a table of at most `table_entries` pre-tokens.

        They are the commonest in about `sample_documents` whole texts. That choice decides speed, never a result.
        """
        tiers = SimpleNamespace(
            **vars(load_model(tokenizer_file)), cache={}, cache_entries=cache_entries
        )
        sample = documents.sample(
            min(1.0, sample_documents / max(documents.count(), 1)), seed=0
        )
        _build_lookup_table(
            tiers,
            _find_frequent_pre_tokens(
                tiers, sample.select(whole_text(column(text))), table_entries
            ),
        )
        return cls(documents.sparkSession.sparkContext.broadcast(tiers), tiers.n_ids)

    def _looked_up(self, texts: pa.Array) -> _EncodedBatch:
        tiers = self.tiers.value
        pieces = pre_tokenize(tiers, texts)
        coded = pieces.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        entries = tiers.slots[_hash_to_slots(distinct, len(tiers.slots))]
        is_miss = pc.not_equal(tiers.pieces.take(entries), coded.dictionary).to_numpy(
            zero_copy_only=False
        )
        missed = _encode_with_cache(tiers, distinct[is_miss].tolist())
        lengths = tiers.lengths[entries].astype(np.int32)
        lengths[is_miss] = missed.value_lengths().to_numpy()
        entries[is_miss] = len(tiers.ids) + np.arange(len(missed))
        occurrences = coded.indices.to_numpy()
        reached = np.concatenate([[0], np.cumsum(lengths[occurrences])])
        return _EncodedBatch(
            entries[occurrences], missed, reached[pieces.offsets.to_numpy()]
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        return np.diff(self._looked_up(texts).ends)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offsets between which each text's ids lie."""
        batch = self._looked_up(texts)
        ids = pa.concat_arrays([self.tiers.value.ids, batch.missed]).take(batch.entries)
        return ids.flatten().to_numpy(), batch.ends


def count_tokens(
    documents: DataFrame, tokens: TokenLookup, text: str = "text"
) -> DataFrame:
    """Add `n_tokens`, for the whole text, without special tokens added, truncation or padding.

    The string of a special token inside a text counts as that token. Null, empty and blank texts have 0. Every
    row stays, repeated or not, and an input column `n_tokens` is replaced.
    """

    def count(texts: pa.Array) -> pa.Array:
        return pa.array(tokens.count(texts), pa.int64())

    return with_derived_columns(
        documents,
        arrow_udf(count, "long")(whole_text(column(text))),
        lambda n: {"n_tokens": n},
    )
