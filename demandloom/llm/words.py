"""Vectorized tokenization of text batches, without creating a Python object per word."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from demandloom.llm.arrays import iter_batch_slices, split_segments, mix64

WHITESPACE = " \t\n\v\f\r"

# The SplitMix64 increment; its small multiples are well spread over the 64-bit range.
_SALT_STEP = np.uint64(0x9E3779B97F4A7C15)


def build_byte_classes(separators: str, symbols: str = "") -> bytes:
    """Build a lookup table for ``split_words``: separators delimit words, and consecutive symbols form one word."""
    return bytes(
        0 if chr(byte) in separators else 2 if chr(byte) in symbols else 1
        for byte in range(256)
    )


WHITESPACE_DELIMITED = build_byte_classes(WHITESPACE)
WORDS_AND_SYMBOLS = build_byte_classes(WHITESPACE, string.punctuation)
LETTERS = build_byte_classes(
    "".join(chr(code) for code in range(128) if not chr(code).isalpha())
)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words. Text ``i`` consists of ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.LargeBinaryArray
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the 64-bit word hash for each code. Unlike codes, hashes are stable across batches."""
        vocabulary_hashes = map(
            xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocabulary_hashes, np.uint64, len(self.vocabulary))[
            self.codes
        ]


def split_words(
    texts: pa.Array, byte_classes: bytes, fold_case: bool = True
) -> EncodedWords:
    """Split texts into maximal runs of one byte class. ``fold_case`` lowercases ASCII. Nulls yield no words."""
    content, boundaries, word_runs, offsets = _runs(texts, byte_classes)
    encoded = (
        to_binary_array(content.lower() if fold_case else content, boundaries)
        .take(word_runs)
        .dictionary_encode()
    )
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_words(texts: pa.Array, byte_classes: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per word, tokenized as in ``split_words``, and each text's offset into the hashes.

    Words are hashed in eight-byte chunks, which is twice as fast as building a vocabulary first.
    """
    content, boundaries, word_runs, offsets = _runs(texts, byte_classes)
    uint64_windows = np.ndarray(
        len(content) + 1, "<u8", content.lower() + bytes(8), strides=(1,)
    )

    def hash_chunks(
        starts: np.ndarray, sizes: np.ndarray, salts: np.ndarray
    ) -> np.ndarray:
        chunks = uint64_windows[starts] << (64 - 8 * sizes).view(np.uint64)
        return mix64(chunks + salts.view(np.uint64) * _SALT_STEP)

    # Salt a word's first chunk with the word length, and each later chunk with its position.
    starts = boundaries[word_runs]
    lengths = boundaries[word_runs + 1] - starts
    hashes = hash_chunks(starts, np.minimum(lengths, 8), lengths)
    long_words = np.flatnonzero(lengths > 8)
    word_idx, positions, sizes = split_segments(lengths[long_words] - 8, 8)
    np.add.at(
        hashes,
        long_words[word_idx],
        hash_chunks(
            starts[long_words[word_idx]] + 8 + positions, sizes, -1 - positions
        ),
    )
    return hashes, offsets


def _runs(
    texts: pa.Array, byte_classes: bytes
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated bytes, byte-class run boundaries, word run indices and per-text word offsets."""
    data, text_offsets = flatten_bytes(texts)
    content = data.tobytes()
    class_ids = np.frombuffer(content.translate(byte_classes), np.uint8)
    is_boundary = np.ones(len(class_ids) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(class_ids[boundaries[:-1]] != 0)
    return (
        content,
        boundaries,
        word_runs,
        np.searchsorted(boundaries[word_runs], text_offsets),
    )


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten string or binary values into one byte array and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    if values.null_count:
        values = values.fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(
    data: np.ndarray | bytes, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a binary array, inverting ``flatten_bytes``. ``offsets`` are in bytes for any type of ``data``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def slice_by_bytes(
    texts: pa.Array | pa.ChunkedArray, target_bytes: int
) -> Iterator[slice]:
    """Yield slices of about ``target_bytes``, so a task's working memory is independent of Spark's batch size."""
    return iter_batch_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, target_bytes
    )
