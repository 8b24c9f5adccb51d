"""Pack documents into training sequences along a space-filling curve, so similar documents share a context window.

Each document's hashed token counts are projected to a few dimensions, and the Hilbert index of that point is its
sort key. The sorted documents are concatenated into one token stream and split into fixed-length sequences.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_sort,
    arrow_udf,
    call_function,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    transform,
)

from lakekit.functions.columns import column
from lakekit.llm.ranges import OrderedRows
from lakekit.llm.texts import whole_text
from lakekit.llm.tokens import TokenLookup

SEQUENCE_LENGTH = 2048
CURVE_DIMENSIONS = 4
BUCKET_BITS = 9
# 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_FACTOR = np.uint32(0x9E3779B1)


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index for each row of grid coordinates, which must be below 2^bits.

    See Skilling, "Programming the Hilbert curve", 2004.
    """
    axes = coordinates.T.astype(np.int64)
    levels = [1 << bit for bit in range(bits - 1, 0, -1)]
    for level in levels:
        for axis in axes:
            is_reflected = (axis & level) != 0
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & (level - 1))
            axes[0] ^= np.where(is_reflected, level - 1, swap_mask)
            axis ^= swap_mask
    gray_code = np.bitwise_xor.accumulate(axes)
    flip_mask = np.zeros(len(coordinates), np.int64)
    for level in levels:
        flip_mask ^= np.where(gray_code[-1] & level, level - 1, 0)
    keys = np.zeros(len(coordinates), np.int64)
    for bit in reversed(range(bits)):
        for axis in gray_code ^ flip_mask:
            keys = (keys << 1) | ((axis >> bit) & 1)
    return keys


def _compute_curve_keys(
    token_ids: np.ndarray, offsets: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    n_documents, (n_buckets, dimensions) = len(offsets) - 1, projection.shape
    buckets = (token_ids.view(np.uint32) * _HASH_FACTOR) >> (32 - BUCKET_BITS)
    flat_indices = (
        np.repeat(np.arange(n_documents) * n_buckets, np.diff(offsets)) + buckets
    )
    counts = np.bincount(flat_indices, minlength=n_documents * n_buckets).reshape(
        n_documents, n_buckets
    )
    # Square roots downweight frequent tokens, and mean centering removes the component common to all long documents.
    vectors = np.sqrt(counts, dtype=np.float32)
    vectors -= vectors.mean(axis=1, keepdims=True)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    # The coordinates are approximately standard normal, so this logistic function spreads them evenly over the grid.
    uniform_coords = 1 / (1 + np.exp(-1.7 * (vectors @ projection)))
    bits = 62 // dimensions
    return hilbert_keys(
        np.minimum((uniform_coords * 2**bits).astype(np.int64), 2**bits - 1), bits
    )


def _tokenize_and_pack(
    text: Column,
    tokenizer: TokenLookup,
    eod_id: int,
    id_dtype: np.dtype,
    projection: np.ndarray,
) -> Column:
    def tokenize(texts: pa.Array) -> pa.Array:
        token_ids, offsets = tokenizer.encode(texts)
        ids_with_eod = np.insert(token_ids.astype(id_dtype), offsets[1:], eod_id)
        offsets_with_eod = offsets + np.arange(len(offsets))
        buffers = [
            None,
            pa.py_buffer(offsets_with_eod * id_dtype.itemsize),
            pa.py_buffer(ids_with_eod),
        ]
        packed = pa.Array.from_buffers(pa.large_binary(), len(texts), buffers).cast(
            pa.binary()
        )
        fields = [
            packed,
            pa.array(np.diff(offsets_with_eod)),
            pa.array(_compute_curve_keys(token_ids, offsets, projection)),
        ]
        return pa.StructArray.from_arrays(fields, ["packed", "doc_tokens", "curve_key"])

    return arrow_udf(
        tokenize, "struct<packed: binary, doc_tokens: long, curve_key: long>"
    )(whole_text(text))


def _unpack_token_ids(packed: Column, id_dtype: np.dtype) -> Column:
    def unpack(pieces: pa.Array) -> pa.Array:
        buffers = pieces.to_pylist()
        offsets = np.cumsum([0, *map(len, buffers)]) // id_dtype.itemsize
        token_ids = np.frombuffer(b"".join(buffers), id_dtype)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), token_ids.astype(np.int32)
        )

    return arrow_udf(unpack, "array<int>")(packed)


def pack_documents(
    documents: DataFrame,
    tokenizer: TokenLookup,
    eod_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    dimensions: int = CURVE_DIMENSIONS,
    seed: int = 0,
    row_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Append the end-of-document token `eod_id` and split documents into pieces that fill all but the last sequence.

    Returns one row per piece: the document id, `start` (token offset in the document), `length`, `ids`,
    `doc_tokens`, zero-based `sequence_id`, `offset` in the sequence, `curve_key`, and `doc_position` (the document's
    global token offset). Other input columns are dropped. Null or empty text produces only `eod_id`, and long texts
    span multiple sequences. Ties on the key are broken by id, nulls last. Each duplicate row gets its own
    `doc_position`. Texts are read once and never shuffled; their token ids are shuffled instead, using two bytes
    each if the vocabulary size allows.
    """
    if sequence_length < 1 or not 1 <= dimensions <= 31:
        raise ValueError(
            "Sequences must hold a token, and the curve must have 1 to 31 dimensions"
        )
    id_dtype = np.dtype(
        "<u2" if max(tokenizer.vocabulary_size, eod_id + 1) <= 2**16 else "<u4"
    )
    projection = np.random.default_rng(seed).standard_normal(
        (2**BUCKET_BITS, dimensions)
    )
    encoded = _tokenize_and_pack(column(text), tokenizer, eod_id, id_dtype, projection)
    encoded_df = documents.select(
        column(row_id).alias("id"), encoded.alias("encoded")
    ).select("id", "encoded.*")
    ordered_rows = OrderedRows(
        encoded_df, col("curve_key"), col("id"), col("doc_tokens")
    )
    positioned_df = ordered_rows.placed(
        ordered_rows.ranges(), lambda _, token_offset: {"doc_position": token_offset}
    )

    doc_start = col("doc_position")
    doc_end = col("doc_position") + col("doc_tokens")

    def build_piece(sequence_id: Column) -> Column:
        piece_start = greatest(doc_start, sequence_id * sequence_length)
        length = least(doc_end, (sequence_id + 1) * sequence_length) - piece_start
        byte_offset, n_bytes = (
            (n * id_dtype.itemsize).cast("int")
            for n in (piece_start - doc_start, length)
        )
        return struct(
            (piece_start - doc_start).alias("start"),
            length.alias("length"),
            col("packed").substr(byte_offset + 1, n_bytes).alias("part"),
            sequence_id.alias("sequence_id"),
            (piece_start - sequence_id * sequence_length).alias("offset"),
        )

    sequence_ids = sequence(
        *(
            call_function("div", position, lit(sequence_length))
            for position in (doc_start, doc_end - 1)
        )
    )
    pieces = positioned_df.select(
        "id",
        "doc_tokens",
        "curve_key",
        "doc_position",
        inline(transform(sequence_ids, build_piece)),
    )
    token_ids = _unpack_token_ids(col("part"), id_dtype).alias("ids")
    layout_cols = ["doc_tokens", "sequence_id", "offset", "curve_key", "doc_position"]
    return pieces.select(
        col("id").alias(row_id), "start", "length", token_ids, *layout_cols
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int = 0, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per `sequence_id`, with `input_ids` padded to full length and `piece_lengths` for masking."""
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    sequences_df = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    padding = array_repeat(lit(pad_id), (sequence_length - col("n_tokens")).cast("int"))
    input_ids = concat(flatten("pieces.ids"), padding)
    return sequences_df.select(
        "sequence_id",
        input_ids.alias("input_ids"),
        col("pieces.length").alias("piece_lengths"),
    )
