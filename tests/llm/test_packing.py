import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pixelfold.llm import packing, queries, tokenization
from pixelfold.llm.packing import SequenceLimits, Piece
from pixelfold.llm.tokenization import Encoder, Vocabulary

EDGE_CASE_TEXTS = [
    "",
    " \n",
    "It's  12.5%",
    "e ́ é",
    "ΟΔΟΣ Σ",
    "a b c  ",
    "\x01 a\x01 \x00",
    "x<|endoftext|> 😀",
]


def group_rows(rows, key, order_by):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[order_by]):
        groups[row[key]].append(row)
    return groups


def assert_contiguous(pieces, offset_col):
    assert [piece[offset_col] for piece in pieces] == np.cumsum(
        [0, *(piece.length for piece in pieces[:-1])]
    ).tolist()


def test_query_packs_every_token_once_with_little_padding(
    spark, data_dir, texts, vocabulary
):
    rows = queries.packed_pieces(spark, data_dir).collect()
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    by_document = group_rows(rows, "doc_id", "start")
    assert by_document.keys() == texts.keys()
    for doc_id, pieces in by_document.items():
        ids = np.array(
            [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2],
            "<u4",
        )
        assert_contiguous(pieces, "start")
        assert (
            {piece.doc_tokens for piece in pieces}
            == {sum(piece.length for piece in pieces)}
            == {len(ids)}
        )
        assert all(
            piece.ids_crc32 == zlib.crc32(ids[piece.start :][: piece.length])
            for piece in pieces
        )
    sequences = group_rows(rows, "sequence_id", "offset")
    for pieces in sequences.values():
        assert_contiguous(pieces, "offset")
        assert sum(piece.length for piece in pieces) <= 4096
    assert sum(row.length for row in rows) > 0.99 * 4096 * len(sequences)


@pytest.mark.parametrize(
    ("name", "is_word_wise"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_encoder_matches_full_text_tokenization(spark, monkeypatch, name, is_word_wise):
    monkeypatch.setattr(tokenization, "REMEMBERED_BYTES", 100)
    monkeypatch.setattr(tokenization, "N_SLOTS", 8)
    vocabulary = Vocabulary.load(spark, os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder = Encoder(vocabulary)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    assert encoder.is_word_wise == is_word_wise
    for batch in (
        EDGE_CASE_TEXTS[:2],
        EDGE_CASE_TEXTS[:6],
        EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[::-1],
    ):
        encoded = [
            np.frombuffer(ids, "<u4").tolist()
            for ids in encoder.encode(pa.array(batch))
        ]
        assert encoded == [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in batch
        ]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.booleans(), max_size=40)),
    st.builds(SequenceLimits, *[st.integers(1, 12)] * 3),
    st.integers(1, 9),
)
def test_packing_respects_all_sequence_limits(masks, limits, pool_size):
    examples = [
        {"number": n, "ids": bytes(4 * len(mask)), "loss_mask": bytes(mask)}
        for n, mask in enumerate(masks)
    ]
    pieces = (
        piece
        for example in examples
        for piece in packing.split_example(example, limits)
    )
    packed_positions = []
    for sequence in packing.fill_sequences(pieces, limits, pool_size):
        assert (
            0 < len(sequence) <= limits.segments
            and sum(piece.length for piece in sequence) <= limits.tokens
        )
        assert sum(sum(piece.loss_mask) for piece in sequence) <= limits.loss_tokens
        packed_positions += [
            (p.example["number"], p.start + offset)
            for p in sequence
            for offset in range(p.length)
        ]
    assert sorted(packed_positions) == [
        (n, pos) for n, mask in enumerate(masks) for pos in range(len(mask))
    ]


def test_dot_product_heuristic_pairs_long_prompts_with_long_responses():
    pieces = [Piece({}, 0, 50, 5)] * 10 + [Piece({}, 0, 50, 45)] * 10
    sequences = list(
        packing.fill_sequences(
            pieces, SequenceLimits(tokens=100, segments=4, loss_tokens=50)
        )
    )
    assert [
        sorted(piece.loss_tokens for piece in sequence) for sequence in sequences
    ] == [[5, 45]] * 10


def test_loss_mask_selects_only_assistant_turns(spark, vocabulary):
    # Synthetic chat turns, including a duplicate row and nulls.
    turns = [
        (1, 1, "assistant", "blue sky"),
        (1, 0, "user", "why"),
        (1, 0, "user", "why"),
        (2, None, None, None),
    ]
    turns = spark.createDataFrame(
        turns, "conv_id bigint, turn bigint, role string, text string"
    )
    examples = tokenization.tokenize_conversations(turns, vocabulary).coalesce(1)
    assert sorted(
        (row.conv_id, row.length, row.loss_tokens)
        for row in packing.pack(examples).collect()
    ) == [
        (1, 5, 3),
        (2, 1, 0),
    ]
    [sequence] = packing.pack_padded_sequences(
        examples, SequenceLimits(tokens=8), pad_id=9
    ).collect()
    why_id, blue_id, sky_id = (
        Tokenizer.from_str(vocabulary.definition).encode("why blue sky").ids
    )
    assert sequence.input_ids == [why_id, 2, blue_id, sky_id, 2, 2, 9, 9]
    assert sequence.segment_ids == [1, 1, 1, 1, 1, 2, 0, 0]
    assert sequence.loss_mask == [False, False, True, True, True, False, False, False]
