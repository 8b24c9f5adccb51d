"""Pre-tokenization: split texts into pieces that encode to the same token IDs in isolation as in context.

A `model` holds a tokenizer and the metadata needed for splitting. It is plain data, so it can be broadcast to
executors that do not have this package installed.
"""

import re
from itertools import batched, pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

# SentencePiece represents spaces with this character, and treats it as a space in its input.
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_PROBE_TEXT = "It's  3.14, DON'T\tstop!!\nNaïve cafés cost $42... 'tis x86_64 J\N{COMBINING CARON} 東京"


def _class_boundaries() -> np.ndarray:
    """Return a boundary mask of visible ASCII byte pairs: all but two letters, two symbols, or the start of "'s"."""
    characters = [chr(code) if 32 < code < 127 else "" for code in range(256)]
    is_visible = np.array([bool(character) for character in characters])
    is_letter = np.array([character.isalpha() for character in characters])
    is_punct = is_visible & ~np.array([character.isalnum() for character in characters])
    is_boundary = (
        np.outer(is_visible, is_visible)
        & ~np.outer(is_letter, is_letter)
        & ~np.outer(is_punct, is_punct)
    )
    is_boundary[ord("'"), is_letter] = False
    return is_boundary.ravel()


def _word_starts() -> np.ndarray:
    """Return a mask of byte pairs where a space precedes a byte that cannot start a whitespace character."""
    starts = np.zeros((256, 256), bool)
    starts[ord(" "), 33:] = True
    starts[
        ord(" "),
        [chr(code).encode()[0] for code in range(0x3001) if chr(code).isspace()],
    ] = False
    return starts.ravel()


def _word_ends() -> np.ndarray:
    """Return a mask of byte pairs where a space follows a byte that cannot end a space or the space marker."""
    ends = np.zeros((256, 256), bool)
    ends[:, ord(" ")] = True
    ends[[ord(" "), _SPACE_MARKER.encode()[-1]], ord(" ")] = False
    return ends.ravel()


def _find_boundary_offsets(
    texts: pa.Array, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated text bytes, the text offsets, and the positions of byte pairs set in `boundaries`."""
    texts = texts.cast(pa.string())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset
    )
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return (
        data,
        offsets - offsets[0],
        np.flatnonzero(boundaries[(data[:-1].astype(np.uint16) << 8) | data[1:]]),
    )


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def _split_before_words(model: SimpleNamespace, texts: pa.Array) -> pa.ListArray:
    """Split before each word's leading space, where a byte-level tokenizer starts a new pre-token."""
    data, offsets, positions = _find_boundary_offsets(texts, model.boundaries)
    splits = np.sort(np.concatenate([offsets, positions]), kind="stable")
    return pa.ListArray.from_arrays(
        np.searchsorted(splits, offsets).astype(np.int32),
        _to_string_array(data, splits),
    )


def _split_after_words(model: SimpleNamespace, texts: pa.Array) -> pa.ListArray:
    """Split after each word and drop the separating space, since SentencePiece prepends one to non-empty input."""
    data, offsets, positions = _find_boundary_offsets(texts, model.boundaries)
    spaces = positions[~np.isin(positions + 1, [offsets, offsets - 1])] + 1
    splits = np.sort(np.concatenate([offsets, spaces]), kind="stable")
    pieces = _to_string_array(
        np.delete(data, spaces), splits - np.searchsorted(spaces, splits)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(splits, offsets).astype(np.int32), pieces
    )


def _split_between_classes(model: SimpleNamespace, texts: pa.Array) -> pa.ListArray:
    """Split on whitespace and between ASCII character classes, as a case-folding tokenizer does.

    Texts with special tokens or combining accents, where case can matter, are split on whitespace only.
    """
    data, offsets, positions = _find_boundary_offsets(
        pc.ascii_lower(texts), model.boundaries
    )
    spaced = _to_string_array(
        np.insert(data, positions + 1, ord(" ")),
        offsets + np.searchsorted(positions + 1, offsets),
    )
    return pc.ascii_split_whitespace(
        pc.if_else(pc.match_substring_regex(texts, model.verbatim), texts, spaced)
    )


_SPLITTERS = {
    "byte_level": _split_before_words,
    "sentencepiece": _split_after_words,
    "folding": _split_between_classes,
}


def pre_tokenize(model: SimpleNamespace, texts: pa.Array) -> pa.ListArray:
    """Split texts at guaranteed pre-token boundaries. The tokenizer may split each piece further when encoding."""
    return _SPLITTERS[model.kind](model, texts).cast(pa.list_(pa.binary()))


def encode_pieces(model: SimpleNamespace, pieces: list[bytes]) -> list[bytes]:
    """Return the token IDs of each piece, packed as int32 bytes."""
    if model.kind == "sentencepiece":
        return [
            np.array(model.tokenizer.encode(piece.decode()), np.int32).tobytes()
            for piece in pieces
        ]
    packed = []
    for batch in batched(map(bytes.decode, pieces), 1024):
        encoding = model.tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32).tobytes()
        offsets = 4 * np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
        packed += [ids[start:end] for start, end in pairwise(offsets.tolist())]
    return packed


def _sentencepiece_model(path: str) -> SimpleNamespace:
    tokenizer = SentencePieceProcessor(model_file=path)
    if any(
        _SPACE_MARKER in tokenizer.id_to_piece(token_id).lstrip(_SPACE_MARKER)
        for token_id in range(len(tokenizer))
    ):
        raise ValueError(f"{path} has tokens that reach across words")
    return SimpleNamespace(
        kind="sentencepiece",
        tokenizer=tokenizer,
        n_ids=len(tokenizer),
        boundaries=_word_ends(),
    )


def _tokenizers_model(path: str) -> SimpleNamespace:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(
        token.lstrip or token.rstrip or re.search(r"\s", token.content)
        for token in added_tokens
    ):
        raise ValueError(f"{path} has special tokens that reach across words")
    is_byte_level = (
        getattr(tokenizer.pre_tokenizer, "use_regex", False)
        and tokenizer.normalizer is None
    )
    return SimpleNamespace(
        kind="byte_level" if is_byte_level else "folding",
        tokenizer=tokenizer,
        n_ids=tokenizer.get_vocab_size(),
        boundaries=_word_starts() if is_byte_level else _class_boundaries(),
        verbatim="|".join(
            [
                r"[\x{300}-\x{36F}]",
                *(f"(?i:{re.escape(token.content)})" for token in added_tokens),
            ]
        ),
    )


def load_model(path: str) -> SimpleNamespace:
    """Load a SentencePiece `.model` or a `tokenizers` file.

    Tokens must not span word boundaries. A `tokenizers` file must either use plain byte-level BPE, or fold case,
    drop whitespace and split between letters, digits and punctuation. Other tokenizers are rejected.
    """
    model = (
        _sentencepiece_model(path)
        if path.endswith(".model")
        else _tokenizers_model(path)
    )
    for probe in (_PROBE_TEXT, _PROBE_TEXT.encode("ascii", "ignore").decode()):
        pieces = pre_tokenize(model, pa.array([probe])).flatten().to_pylist()
        if [b"".join(encode_pieces(model, pieces))] != encode_pieces(
            model, [probe.encode()]
        ):
            raise ValueError(f"{path} does not encode words one by one")
    return model
