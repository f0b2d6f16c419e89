"""Tests that tokenization and sequence packing preserve every token id and its position."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from demandloom.llm.packing import assemble_sequences, pack_pieces, plan_patterns
from demandloom.llm.queries import PACKING_TOKENIZER, get_tokenizer_path
from demandloom.llm.tokenizing import TOKEN_DTYPE, tokenize_pieces
from tests.llm.texts import (
    documents,
    sort_rows,
    generate_text,
    make_df,
    with_conflicting_columns,
)

ROWS = [(n, generate_text(n, 7 * n)) for n in range(40)]
ROWS += [
    (40, None),
    (41, ""),
    (None, "no id"),
    (42, "same"),
    (42, "same"),
    (43, generate_text(43, 20_000)),
    (44, "x" * 5000),
]
ROWS += [
    (
        45,
        "It's  ΟΔΟΣ e\u0301 \u0301a\u00a0b\x1cc\u2003d 12 <|endoftext|>x 😀\x0b's 漢字",
    )
]


def decode_token_ids(data):
    return np.frombuffer(data, TOKEN_DTYPE).tolist()


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 50)))
def test_patterns_cover_histogram_and_match_worst_fit_decreasing(histogram):
    patterns = plan_patterns(histogram, 32)
    assert (
        sum(
            (Counter(pattern.lengths * pattern.count) for pattern in patterns),
            Counter(),
        )
        == histogram
    )
    assert all(sum(pattern.lengths) == pattern.used <= 32 for pattern in patterns)
    pack_sizes = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        pack_sizes.sort()
        if pack_sizes and pack_sizes[0] + length <= 32:
            pack_sizes[0] += length
        else:
            pack_sizes.append(length)
    assert sorted(pack_sizes) == sorted(
        pattern.used for pattern in patterns for _ in range(pattern.count)
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [(PACKING_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_packed_sequences_match_tokenizer_output(spark, name, by_word):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    packed_df = pack_pieces(
        tokenize_pieces(
            documents(spark, ROWS), get_tokenizer_path(name), 1, 128, by_word
        ),
        128,
    )
    pieces = packed_df.collect()
    encoded = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [1])
        for doc_id, text in ROWS
    ]
    expected = [
        (n, start, len(ids), ids[start : start + 128])
        for n, ids in encoded
        for start in range(0, len(ids), 128)
    ]
    assert sort_rows(
        (p.doc_id, p.start, p.doc_tokens, decode_token_ids(p.ids)) for p in pieces
    ) == sort_rows(expected)

    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == len(sequences[piece.sequence_id])
        sequences[piece.sequence_id] += decode_token_ids(piece.ids)
    assert sorted(sequences) == list(range(len(sequences)))
    assert sum(map(len, sequences.values())) > 0.99 * 128 * len(sequences)
    for row in assemble_sequences(packed_df, 128, pad_id=7).collect():
        padding = 0 if row.n_tokens.bit_count() == 1 else 128 - row.n_tokens
        assert (
            padding >= 0
            and decode_token_ids(row.ids) == sequences[row.sequence_id] + [7] * padding
        )


def test_packs_equal_length_pieces_together_and_preserves_columns(spark):
    pieces_df = make_df(
        spark, [(n, 30) for n in range(1000)], n=pa.int64(), tokens=pa.int64()
    )
    pieces_df = with_conflicting_columns(pieces_df).withColumns(
        {"length": pieces_df.tokens, "offset": pieces_df.n}
    )
    packed_rows = (
        pack_pieces(pieces_df, 128)
        .select("sequence_id", "offset", "rank", "lane", "`with.dot`")
        .collect()
    )
    assert sorted(packed_rows) == [
        (n, offset, "rank", "lane", "with.dot")
        for n in range(250)
        for offset in (0, 30, 60, 90)
    ]


def test_empty_input_produces_no_pieces(spark):
    assert (
        pack_pieces(
            tokenize_pieces(
                documents(spark, []), get_tokenizer_path(PACKING_TOKENIZER), 1
            )
        ).count()
        == 0
    )


def test_rejects_invalid_piece_lengths_and_unsupported_by_word_tokenizer(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            make_df(spark, [(0,), (None,), (129,), (128,)], length=pa.int64()), 128
        )
    with pytest.raises(PythonException, match="encodes white space"):
        tokenize_pieces(
            documents(spark, ROWS[:1]),
            get_tokenizer_path("byte_bpe_50k.json"),
            1,
            by_word=True,
        ).count()
