"""Vectorised pre-tokenization for byte-level BPE over batches of texts.

A pre-token is an English contraction, whitespace, or a run of letters, digits or other symbols
with an optional leading space. Tokens never cross pre-token boundaries.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from zonecast.llm.support.arrays import flatten_bytes

WINDOW_BYTES = 1 << 19

# Further input can change the last two pre-tokens, e.g. when "'r" is followed by "e".
_CARRYOVER_TOKENS = 2
_LETTER, _DIGIT, _SIGN, _BLANK = range(4)
# Contraction suffixes that can follow an apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def pre_tokenize(texts: pa.Array) -> pa.LargeBinaryArray:
    """Split non-null texts into a flat array of pre-tokens that shares the input buffer."""
    return _split_pre_tokens(*flatten_bytes(texts))


def iter_pre_token_blocks(
    texts: pa.Array, window_bytes: int = WINDOW_BYTES
) -> Iterator[pa.LargeBinaryArray]:
    """Yield the output of `pre_tokenize` in windows of `window_bytes` to bound memory on long texts.

    Trailing pre-tokens carry over to the next window. A window grows only to fit a longer pre-token.
    """
    data, bounds = flatten_bytes(texts)
    width = window_bytes
    while len(data) > width:
        end = width
        while _is_continuation_byte(data[end]):
            end -= 1
        tokens = _split_pre_tokens(data[:end], bounds.clip(0, end))
        if len(tokens) <= _CARRYOVER_TOKENS:
            width *= 2
            continue
        yield (complete_tokens := tokens[:-_CARRYOVER_TOKENS])
        consumed_bytes = flatten_bytes(complete_tokens)[1][-1]
        data = data[consumed_bytes:]
        bounds = bounds - consumed_bytes
        width = window_bytes
    yield _split_pre_tokens(data, bounds.clip(0))


def _split_pre_tokens(data: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    char_classes = _classify_bytes(data)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[bounds] = True
    is_token_boundary = is_text_boundary.copy()
    is_token_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a pre-token. Only a space is merged into it.
    last_whitespace = np.flatnonzero(
        (char_classes == _BLANK) & is_token_boundary[1:] & ~is_text_boundary[1:]
    )
    is_token_boundary[last_whitespace + 1] = data[last_whitespace] != ord(" ")
    while (is_continuation := _is_continuation_byte(data[last_whitespace])).any():
        last_whitespace -= is_continuation
    is_token_boundary[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_token_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_token_boundary[matches + 1] = False
        is_token_boundary[matches + 1 + len(suffix)] = True

    offsets = np.flatnonzero(is_token_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each byte with the class of the character it belongs to."""
    char_classes = _build_ascii_class_table()[data]
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique_points, inverse = np.unique(code_points, return_inverse=True)
    point_classes = np.array(
        [_classify_code_point(point) for point in unique_points.tolist()], np.uint8
    )
    char_classes[non_ascii] = point_classes[inverse][
        np.cumsum(~_is_continuation_byte(data[non_ascii])) - 1
    ]
    return char_classes


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


@functools.cache
def _build_ascii_class_table() -> np.ndarray:
    return np.array([_classify_code_point(point) for point in range(256)], np.uint8)


@functools.lru_cache(maxsize=1 << 16)
def _classify_code_point(point: int) -> int:
    """Classify a code point with the tokenizer library, since classes vary by Unicode version."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_DIGIT, "1"), (_SIGN, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + chr(point))) == 1:
            return char_class
    return _BLANK
