import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardhouse.llm import queries
from cardhouse.llm.packing import SumOfSquaresPacker, assemble_sequences, pack_pieces
from cardhouse.llm.tokenization import (
    Encoder,
    tokenize_into_pieces,
    resolve_tokenizer_path,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_sorted_rows,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [*" \n\t\r\x1c\x85\xa0\u2003\u3000a'sZ1.,_|é—😀"]
FRAGMENTS += ["  ", "'ll", " the", "<|endoftext|>"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(request.param))
    return tokenizer, Encoder(tokenizer.to_str())


@settings(max_examples=1_000, deadline=None)
@example(["\n\n<|endoftext|>", "a  b\n\nc \n d\n\n", "e"])
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_word_cache_preserves_token_ids(encoders, texts):
    tokenizer, encoder = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize("cache_bytes", [0, 2_000])
def test_cache_eviction_preserves_token_ids(cache_bytes):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    encoder = Encoder(tokenizer.to_str(), cache_bytes)
    for text in (
        generate_text(1, 500),
        "x" * 5_000,
        "",
        generate_text(2, 500),
        generate_text(1, 500),
    ):
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@given(st.lists(st.integers(1, 12)))
def test_placement_minimizes_sum_of_squares(lengths):
    def compute_placement_cost(sequence_id, length):
        remaining_gaps = (
            gap - length * (other_id == sequence_id) for other_id, gap in gaps.items()
        )
        return sum(count**2 for gap, count in Counter(remaining_gaps).items() if gap)

    packer, gaps = SumOfSquaresPacker(12), {}
    for length in lengths:
        candidates = {
            n: (compute_placement_cost(n, length), gap)
            for n, gap in gaps.items()
            if gap >= length
        }
        sequence_id, offset = packer.place(length)
        assert (
            candidates[sequence_id] == min(candidates.values())
            if candidates
            else sequence_id not in gaps
        )
        assert offset == 12 - gaps.get(sequence_id, 12)
        gaps[sequence_id] = 12 - offset - length


def test_documents_round_trip_through_packed_sequences(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        generate_text(0, 20_000),
    ]
    rows = list(
        enumerate(texts + [generate_text(n, rng.randrange(60)) for n in range(150)])
    )
    rows += [rows[20], (None, "no id")]
    pieces_df = with_conflicting_columns(
        tokenize_into_pieces(
            create_documents_df(spark, rows), path, end_id=2, capacity=64
        )
    )
    packed_df = pack_pieces(pieces_df, 64, shards=3)
    assembled = assemble_sequences(packed_df).collect()
    sequences = {row.sequence_id: np.frombuffer(row.ids, "<u4") for row in assembled}
    actual, layout = [], defaultdict(list)
    for row in packed_df.collect():
        ids = sequences[row.sequence_id][row.offset : row.offset + row.length].tolist()
        actual.append((row.doc_id, row.piece, row.start, ids))
        layout[row.sequence_id].append((row.offset, row.length))
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        boundaries = sorted({0, *range(len(ids), 0, -64)})
        expected += [
            (doc_id, n, start, ids[start:end])
            for n, (start, end) in enumerate(pairwise(boundaries))
        ]
    assert to_sorted_rows(actual) == to_sorted_rows(expected)
    for sequence_id, parts in layout.items():
        offsets, lengths = zip(*sorted(parts))
        assert [*offsets, len(sequences[sequence_id])] == [0, *accumulate(lengths)]
        assert sum(lengths) <= 64
    assert to_sorted_rows(
        pack_pieces(pieces_df.repartition(5), 64, shards=3)
    ) == to_sorted_rows(packed_df)


def test_rejects_piece_exceeding_sequence_capacity():
    with pytest.raises(ValueError, match="fits no sequence"):
        SumOfSquaresPacker(8).place(9)


def test_query_padding_is_under_half_a_percent(spark, medium_dir):
    layout_df = queries.packing_layout(spark, medium_dir)
    assert (
        layout_df.selectExpr(
            "sum(length) / count(DISTINCT sequence_id) / 1024"
        ).first()[0]
        > 0.995
    )


def test_query_checksums_match_reference_tokenization(spark, medium_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER_FILE))
    expected = []
    for doc in queries.read_table(spark, medium_dir, "documents").collect():
        ids = np.array(
            [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        boundaries = sorted({0, *range(len(ids), 0, -1024)})
        expected += [
            (doc.doc_id, start, end - start, crc32(ids[start:end]))
            for start, end in pairwise(boundaries)
        ]
    layout_df = queries.packing_layout(spark, medium_dir)
    assert to_sorted_rows(
        layout_df.select("doc_id", "start", "length", "ids_crc32")
    ) == to_sorted_rows(expected)
