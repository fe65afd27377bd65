"""Test that packing round-trips token IDs and that the plan matches a sequential reference."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text
from tests.support import sort_rows, collect_rows
from wattledger.errors import DataQualityError
from wattledger.llm import tokens
from wattledger.llm.corpus import read_corpus_table, default_tokenizer_path
from wattledger.llm.packing import (
    assemble_sequences,
    pack_documents,
    pack_pieces,
    plan_packing,
)
from wattledger.llm.queries import sequence_packing


def reference_pieces(docs: list[tuple], capacity: int = 2048) -> list[tuple]:
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    pieces = []
    for doc_id, text, *_ in docs:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece = token_ids[start : start + capacity]
            pieces.append(
                (doc_id, piece_index, start, len(piece), zlib.crc32(piece.tobytes()))
            )
    return sort_rows(pieces)


def reference_sequence_lengths(lengths: list[int], capacity: int) -> list[int]:
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    seq_lengths = []
    while large_lengths:
        seq_lengths.append(large_lengths.pop())
        if candidates := [
            length for length in large_lengths if seq_lengths[-1] + length <= capacity
        ]:
            large_lengths.remove(candidates[-1])
            seq_lengths[-1] += candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        best_fit = max(
            (
                seq_length
                for seq_length in seq_lengths
                if seq_length + length <= capacity
            ),
            default=0,
        )
        if best_fit:
            seq_lengths.remove(best_fit)
        seq_lengths.append(best_fit + length)
    return sorted(seq_lengths)


def contiguous_sequence_lengths(placements: list[tuple]) -> list[int]:
    """Assert (sequence_id, offset, length) rows are contiguous and return sorted sequence lengths."""
    seq_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == seq_lengths[sequence_id]
        seq_lengths[sequence_id] += length
    return sorted(seq_lengths.values())


@settings(max_examples=300)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_plan_matches_sequential_packing(lengths):
    placements, ranks = [], Counter()
    for slots in plan_packing(Counter(lengths), 30):
        assert slots.first_rank == ranks[slots.length]
        ranks[slots.length] += slots.n_pieces
        for sequence_index, slot_index in (
            divmod(n, slots.per_sequence) for n in range(slots.n_pieces)
        ):
            offset = slots.first_offset + slot_index * slots.length
            placements.append(
                (slots.first_sequence + sequence_index, offset, slots.length)
            )
    assert ranks == Counter(lengths)
    assert contiguous_sequence_lengths(placements) == reference_sequence_lengths(
        lengths, 30
    )


def test_plan_size_is_bounded_for_a_trillion_pieces():
    histogram = {length: 10**12 // (length + 100) for length in range(1, 2049)}
    assert len(plan_packing(histogram, 2048)) < 10 * 2048


def test_packed_sequences_round_trip_token_ids(spark):
    boundary_docs = [(n, "a " * n, "a") for n in (2046, 2047, 2048, 4095)]
    docs = [
        *boundary_docs,
        *((i, generate_text(i, 7 * i), "a") for i in range(60)),
        *EDGE_CASE_DOCUMENTS,
    ]
    packed_df = pack_documents(
        create_documents_df(spark, docs), default_tokenizer_path()
    )
    layout = packed_df.drop("ids").toArrow()
    assert collect_rows(
        layout, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == reference_pieces(docs)
    sequences = dict(collect_rows(assemble_sequences(packed_df), "sequence_id", "ids"))
    placements = collect_rows(layout, "sequence_id", "offset", "length", "ids_crc32")
    for sequence_id, offset, length, checksum in placements:
        assert (
            zlib.crc32(sequences[sequence_id][4 * offset : 4 * (offset + length)])
            == checksum
        )
    assert max(map(len, sequences.values())) == 4 * 2048


def test_packing_skewed_lengths_is_independent_of_partitioning(any_size):
    length_col = F.when(F.col("id") % 3 == 0, 17).otherwise(F.col("id") * 7 % 100 + 1)
    pieces_df = any_size.range(3000).withColumn("length", length_col)
    packed = pack_pieces(pieces_df, 100).toArrow()
    placements = collect_rows(packed, "sequence_id", "offset", "length")
    assert contiguous_sequence_lengths(placements) == reference_sequence_lengths(
        [placement[2] for placement in placements], 100
    )
    assert collect_rows(pack_pieces(pieces_df.repartition(5), 100)) == collect_rows(
        packed
    )


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(
        create_documents_df(spark, []), default_tokenizer_path()
    ).isEmpty()


def test_rejects_pieces_with_invalid_length(spark):
    with pytest.raises(DataQualityError, match="2 pieces"):
        pack_pieces(spark.range(12).withColumn("length", F.col("id")), 10)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    tokenizer = Tokenizer.from_file(path)
    encoder = tokens.TextEncoder(path)
    characters = " \n\t\x0b\x1c\x85\xa0'sΣİJeÉß×1.,😀\u0301\u030c"
    fragments = st.sampled_from([*characters, "<|endoftext|>", "'ll"])

    @settings(max_examples=600)
    @given(st.lists(fragments, max_size=30).map("".join))
    def assert_matches_tokenizer(text):
        token_ids = np.frombuffer(encoder.encode(text.encode()), "<u4").tolist()
        assert token_ids == tokenizer.encode(text, add_special_tokens=False).ids

    with patch.object(tokens, "_CACHED_WORDS", 40):
        assert_matches_tokenizer()


def test_query_achieves_high_packing_efficiency(spark, warehouse):
    sf_dir = warehouse("sf0.001")
    packed = sequence_packing(spark, sf_dir).toArrow()
    expected = reference_pieces(
        collect_rows(read_corpus_table(spark, sf_dir, "documents"))
    )
    assert (
        collect_rows(packed, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    seq_lengths = contiguous_sequence_lengths(
        collect_rows(packed, "sequence_id", "offset", "length")
    )
    assert max(seq_lengths) <= 2048 and sum(seq_lengths) > 0.97 * 2048 * len(
        seq_lengths
    )
