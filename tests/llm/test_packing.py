"""Tests that sequence packing round-trips token ids exactly."""

import math
import random
import statistics
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import documents, random_text, sample_rows
from tests.support import get_data_dir, collect_rows
from tripmill.llm import queries
from tripmill.llm.packing import (
    AttentionCost,
    assemble_sequences,
    plan_balanced_placements,
    pack_documents,
)
from tripmill.llm.tokens import encoder, token_ids_to_bytes, get_tokenizer_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "ΟΔΟΣ İ é ́a",
    "it 's\xa0x\x1cy 😀",
    "a<|endoftext|>b 123",
    "~ a~",
]


def reference_token_ids(vocabulary: str, texts: list) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(vocabulary))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]


def assert_contiguous_packing(pieces: list[tuple], capacity: float) -> Counter:
    token_counts = Counter()
    for key, offset, length in sorted(pieces):
        assert offset == token_counts[key] and length > 0
        token_counts[key] += length
    assert all(size <= capacity for size in token_counts.values())
    return token_counts


@given(st.lists(st.integers(1, 90), max_size=60), st.integers(1, 40))
def test_places_every_token_once_in_minimum_number_of_sequences(sizes, capacity):
    placements = plan_balanced_placements(sizes, capacity, AttentionCost())
    sequence_lengths = assert_contiguous_packing(
        [(p.sequence, p.offset, p.length) for p in placements], capacity
    )
    document_lengths = assert_contiguous_packing(
        [(p.document, p.start, p.length) for p in placements], math.inf
    )
    assert document_lengths == dict(enumerate(sizes))
    assert len(sequence_lengths) == math.ceil(sum(sizes) / capacity)


def test_assigns_document_to_sequence_with_lowest_cost_not_fewest_tokens():
    placements = plan_balanced_placements(
        [10, 6, 6, 4], 20, AttentionCost(linear=0, quadratic=1)
    )
    assert [(p.sequence, p.length) for p in placements] == [
        (0, 10),
        (1, 6),
        (1, 6),
        (1, 4),
    ]


def test_balanced_packing_has_lower_cost_variance_than_concatenation():
    rng, cost = random.Random(4), AttentionCost()
    sizes = [min(2000, math.ceil(rng.lognormvariate(5.5, 1))) for _ in range(3000)]
    balanced_costs = Counter()
    concatenated_costs = Counter()
    position = 0
    for placement in plan_balanced_placements(sizes, 4096, cost):
        balanced_costs[placement.sequence] += cost.of(placement.length)
    for size in sizes:
        for piece_length in (
            head_length := min(size, 4096 - position % 4096),
            size - head_length,
        ):
            concatenated_costs[position // 4096] += cost.of(piece_length)
            position += piece_length
    full_sequence_costs = list(concatenated_costs.values())[:-1]
    assert (
        statistics.stdev(balanced_costs.values())
        < statistics.stdev(full_sequence_costs) * 0.75
    )


def test_per_word_encoding_matches_reference_tokenizer():
    rng = random.Random(11)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.VOCABULARY_FILE))
    unicode_ranges = [
        range(0x250),
        range(0x300, 0x400),
        range(0x900, 0x1200),
        range(0x1F00, 0x2200),
    ]
    alphabet = [
        chr(code_point)
        for unicode_range in unicode_ranges
        for code_point in unicode_range
    ]
    alphabet += list(" \n'sa😀\u0344\ufb2c") * 100
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(80))) for _ in range(2000)]
    expected = [
        token_ids_to_bytes(tokenizer.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]
    assert encoder(tokenizer.to_str())([text.encode() for text in texts]) == expected


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packing_round_trips_token_ids_for_every_row(spark, vocabulary):
    rng = random.Random(5)
    texts = EDGE_CASE_TEXTS + [
        random_text(rng, rng.choice([3, 20, 900])) for _ in range(40)
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (None, "none either"),
        *[(7, texts[7])] * 30,
    ]
    tokenizer_path = get_tokenizer_path(vocabulary)
    pieces = pack_documents(
        documents(spark, rows), tokenizer_path, capacity=100, pool_bytes=5000
    ).collect()
    reconstructed_ids = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        reconstructed_ids[piece.doc_id, piece.copy] += np.frombuffer(
            piece.ids, "<u4"
        ).tolist()
    expected = zip(
        (row[0] for row in rows),
        reference_token_ids(vocabulary, [row[1] for row in rows]),
    )
    assert Counter((key[0], *ids) for key, ids in reconstructed_ids.items()) == Counter(
        (doc_id, *ids) for doc_id, ids in expected
    )
    assert_contiguous_packing(
        [(piece.sequence_id, piece.offset, piece.length) for piece in pieces], 100
    )
    repacked_df = pack_documents(
        documents(spark, rows[::-1]), tokenizer_path, capacity=100, pool_bytes=5000
    )
    assert Counter(repacked_df.collect()) == Counter(pieces)


def test_pads_sequences_unless_length_is_power_of_two(spark):
    tokenizer_path = get_tokenizer_path(queries.VOCABULARY_FILE)
    for text, expected_length in (("a b c", 4), ("a b", 10)):
        pieces_df = pack_documents(
            documents(spark, [(1, text)]), tokenizer_path, capacity=10
        )
        ((_, _, ids),) = collect_rows(assemble_sequences(pieces_df, capacity=10))
        (expected,) = reference_token_ids(queries.VOCABULARY_FILE, [text])
        assert np.frombuffer(ids, "<u4").tolist() == expected + [0] * (
            expected_length - len(expected)
        )
    assert pack_documents(documents(spark, []), tokenizer_path).isEmpty()


def test_packed_pieces_query_has_correct_checksums_and_low_padding(spark):
    doc_ids, texts = zip(*sample_rows("documents", "doc_id", "text"))
    token_ids_by_doc = dict(
        zip(doc_ids, reference_token_ids(queries.VOCABULARY_FILE, texts))
    )
    pieces = queries.packed_pieces(spark, get_data_dir("sf0.01")).collect()
    for piece in pieces:
        expected_ids = np.array(
            token_ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length],
            "<u4",
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(expected_ids),
            len(token_ids_by_doc[piece.doc_id]),
        )
    sequence_lengths = assert_contiguous_packing(
        [(p.sequence_id, p.offset, p.length) for p in pieces], 4096
    )
    assert (
        sequence_lengths.total()
        == sum(map(len, token_ids_by_doc.values()))
        > 0.99 * 4096 * len(sequence_lengths)
    )
