"""Tokenize documents and split them into pieces that fit in a training sequence."""

from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from demandloom.llm.arrays import iter_batch_slices, split_segments, lengths_to_offsets
from demandloom.llm.runtime import select_id_and_text, release_memory, ship_package
from demandloom.llm.words import (
    WHITESPACE_DELIMITED,
    to_binary_array,
    slice_by_bytes,
    flatten_bytes,
    split_words,
)

TOKEN_DTYPE = np.dtype("<u4")
MAX_TOKENIZER_BYTES = 64 << 20

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLICE_BYTES = 2 << 20
_CHARS_PER_CALL = 64 << 10
_WORDS_PER_LINE = 32
_WORD_CACHE_BYTES = 48 << 20
_IS_LETTER = bytes(bytes([byte]).isalpha() for byte in range(256))
_IS_PUNCTUATION = bytes(byte in b".,:;!?" for byte in range(256))
_PROBE_TEXT = "It's  one,\ttwo.\n\n3 Ünd <b>four</b> e.g. five?! Six: www.example.com; "


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    max_length: int = 2048,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split it into pieces of at most ``max_length`` tokens.

    Returns ``doc_id``, ``start`` (the piece's token offset in the document), ``length``, ``doc_tokens`` and ``ids``
    (unsigned 32-bit little-endian). Only a document's last piece can be shorter. Null or empty text produces one piece
    containing only ``eos_token_id``. Every row is treated as a document, including duplicates and rows with null ids.

    ``tokenizer_path`` is a ``tokenizers`` file on the driver. Set ``by_word`` if the tokenizer discards whitespace
    and splits on whitespace and before punctuation. Each distinct word is then encoded only once, which is several
    times faster.
    """
    if Path(tokenizer_path).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(
            f"A tokenizer file may have {MAX_TOKENIZER_BYTES} bytes at most."
        )
    ship_package(docs.sparkSession)
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(
        _Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder: _Encoder = broadcast_encoder.value
        if by_word and not encoder.ignores_spaces():
            raise ValueError(
                "This tokenizer encodes white space, so it cannot be applied word by word."
            )
        encode = encoder.word_by_word if by_word else encoder.whole_texts
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES):
                release_memory()
                ids, offsets = encode(batch["text"][row_slice])
                doc_tokens = np.diff(offsets) + 1
                doc_indices, starts, lengths = split_segments(doc_tokens, max_length)
                pieces = to_binary_array(
                    np.insert(ids, offsets[1:], eos_token_id),
                    lengths_to_offsets(lengths) * TOKEN_DTYPE.itemsize,
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                        "start": starts,
                        "length": lengths,
                        "doc_tokens": doc_tokens[doc_indices],
                        "ids": pieces.cast(pa.binary()),
                    }
                )
        release_memory()

    return select_id_and_text(docs).mapInArrow(tokenize_batches, _PIECES_SCHEMA)


class _Encoder:
    """Encodes batches of texts into a flat array of token ids with per-text offsets.

    When broadcast, the encoder and its word cache stay in a Python worker's memory until the worker runs an
    unrelated task.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._known = pa.schema(
            dict.fromkeys(("word", "ids"), pa.large_binary())
        ).empty_table()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _word_endings(self) -> np.ndarray:
        """Boolean mask, indexed by token id, of tokens with the end-of-word suffix (if the vocabulary uses one)."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocab = self._tokenizer.get_vocab()
        word_end_ids = [
            token_id
            for token, token_id in vocab.items()
            if suffix and token.endswith(suffix)
        ]
        return np.isin(np.arange(max(vocab.values()) + 1), word_end_ids)

    def ignores_spaces(self) -> bool:
        probe = pa.array([_PROBE_TEXT])
        return np.array_equal(self.whole_texts(probe)[0], self.word_by_word(probe)[0])

    def whole_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _to_token_ids(self._encode(_decode_texts(texts)))

    def word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(
            _separate_punctuation(texts), WHITESPACE_DELIMITED, fold_case=False
        )
        ids, word_offsets = _to_token_ids(
            self._ids_of(words.vocabulary).take(words.codes)
        )
        return ids, word_offsets[words.offsets]

    def _ids_of(self, unique_words: pa.Array) -> pa.Array:
        """Look up the token ids of each distinct word, encoding and caching any cache misses."""
        match_indices = pc.index_in(self._known["word"], value_set=unique_words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(unique_words)), hit_indices)
        new_words = np.array(_decode_texts(unique_words.take(miss_indices)), object)
        is_alpha = np.fromiter(map(str.isalpha, new_words), bool)
        new_indices = np.concatenate([miss_indices[is_alpha], miss_indices[~is_alpha]])
        new_ids = [
            self._encode_letter_words(new_words[is_alpha].tolist()),
            self._encode(new_words[~is_alpha].tolist()),
        ]
        ids = pa.concat_arrays(
            [*self._known["ids"].filter(match_indices.is_valid()).chunks, *new_ids]
        )

        if self._known.nbytes > _WORD_CACHE_BYTES:
            # Frequent words tend to be cached first, so evict the newest entries.
            self._known = self._known[: self._known.num_rows // 2]
        new_entries = pa.table(
            {"word": unique_words.take(new_indices), "ids": pa.concat_arrays(new_ids)}
        )
        self._known = (
            pa.concat_tables([self._known, new_entries])
            if len(new_indices)
            else self._known
        )
        return ids.take(np.argsort(np.concatenate([hit_indices, new_indices])))

    def _encode_letter_words(self, words: list[str]) -> pa.Array:
        """Encode alphabetic words joined into lines, which is twice as fast as encoding them individually.

        Splitting the result requires exactly one end-of-word token per word; otherwise fall back to per-word encoding.
        """
        if not self._word_endings.any():
            return self._encode(words)
        lines = [
            " ".join(words[start : start + _WORDS_PER_LINE])
            for start in range(0, len(words), _WORDS_PER_LINE)
        ]
        ids, _ = _to_token_ids(self._encode(lines))
        ends = np.flatnonzero(self._word_endings[ids]) + 1
        if len(ends) != len(words):
            return self._encode(words)
        return to_binary_array(ids, np.append(0, ends) * TOKEN_DTYPE.itemsize)

    def _encode(self, texts: list[str]) -> pa.Array:
        encoded = []
        for batch_slice in iter_batch_slices(
            np.fromiter(map(len, texts), np.int64), _CHARS_PER_CALL
        ):
            encodings = self._tokenizer.encode_batch_fast(
                texts[batch_slice], add_special_tokens=False
            )
            encoded += [
                np.array(encoding.ids, TOKEN_DTYPE).tobytes() for encoding in encodings
            ]
        return pa.array(encoded, pa.large_binary())


def _decode_texts(texts: pa.Array) -> list[str]:
    contents = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [(content or b"").decode(errors="replace") for content in contents]


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a letter and trailing punctuation, so words are not re-encoded for each mark."""
    data, offsets = flatten_bytes(texts)
    punctuation_positions = (
        np.flatnonzero(
            np.frombuffer(data[1:].tobytes().translate(_IS_PUNCTUATION), bool)
        )
        + 1
    )
    split_points = punctuation_positions[
        np.frombuffer(_IS_LETTER, bool)[data[punctuation_positions - 1]]
    ]
    return to_binary_array(
        np.insert(data, split_points, ord(" ")),
        offsets + np.searchsorted(split_points, offsets),
    )


def _to_token_ids(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(encoded)
    return data.view(TOKEN_DTYPE), offsets // TOKEN_DTYPE.itemsize
