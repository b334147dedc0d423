from __future__ import annotations

import os
import struct
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from riskweave.llm import queries
from riskweave.llm.token_counts import UnigramTokenCounter, with_token_counts
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_rows,
    preserves_extra_columns,
    add_stale_columns,
)
from tests.support import read_table

# Serialized protobuf trainer spec that sets the model type to unigram. Later specs override earlier ones.
UNIGRAM_TRAINER_SPEC = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def published_model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE).read_bytes()


@pytest.fixture(scope="module")
def model_path(published_model, tmp_path_factory) -> Path:
    """Write the model with its -1e9 scores replaced, as they cause precision loss in the tokenizer's float32 sums."""
    path = tmp_path_factory.mktemp("vocabulary") / "model"
    path.write_bytes(
        published_model.replace(struct.pack("<f", -1e9), struct.pack("<f", -40_000))
    )
    return path


@pytest.fixture(scope="module")
def encoder(model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_proto=model_path.read_bytes() + UNIGRAM_TRAINER_SPEC
    )


@pytest.fixture(scope="module")
def counter(model_path) -> UnigramTokenCounter:
    return UnigramTokenCounter(model_path.read_bytes())


def build_model_bytes(scores: dict[str, int]) -> bytes:
    """Serialize a SentencePiece model containing ``<unk>`` and the given pieces."""

    def serialize_piece(piece: str, score: float, piece_type: int) -> bytes:
        fields = (
            bytes([10, len(piece.encode())])
            + piece.encode()
            + struct.pack("<BfBB", 21, score, 24, piece_type)
        )
        return bytes([10, len(fields)]) + fields

    return (
        serialize_piece("<unk>", 0, 2)
        + b"".join(serialize_piece(piece, score, 1) for piece, score in scores.items())
        + UNIGRAM_TRAINER_SPEC
    )


@given(
    st.dictionaries(
        st.text("ab▁", min_size=1, max_size=3), st.integers(-4, -1), min_size=1
    ),
    st.text("aabb ?"),
)
@settings(max_examples=1000, deadline=None)
def test_counts_match_sentencepiece_on_ties_and_consecutive_unknowns(scores, text):
    model = build_model_bytes(scores)
    assert UnigramTokenCounter(model).count(text) == len(
        SentencePieceProcessor(model_proto=model).encode(text)
    )


@given(text=st.text() | st.text("the ▁\n\té𝒳<s>"))
@settings(max_examples=500, deadline=None)
def test_counts_match_sentencepiece_on_arbitrary_text(counter, encoder, text):
    assert counter.count(text) == len(encoder.encode(text))


def test_counts_match_sentencepiece_on_corpus(spark, small_dir, model_path, encoder):
    texts = read_table(small_dir, "documents").set_index("doc_id").text
    actual = queries.token_counts(spark, small_dir, model_path=str(model_path))
    assert dict(actual.collect()) == texts.map(encoder.encode).map(len).to_dict()


def test_default_vocabulary_counts_match_exact_viterbi(
    spark, tiny_dir, published_model
):
    model = SentencePieceProcessor(model_proto=published_model)
    normal_piece_ids = (
        i
        for i in range(len(model))
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
    )
    scores = {model.id_to_piece(i): int(model.get_score(i)) for i in normal_piece_ids}
    max_piece_length = max(map(len, scores))
    unk_score = min(scores.values()) - 10

    def count_viterbi_tokens(text: str) -> int:
        text, best_paths = model.normalize(text), [(0, 0)]
        for end in range(1, len(text) + 1):
            pieces = (
                text[start:end] for start in range(max(0, end - max_piece_length), end)
            )
            edges = [
                (len(piece), scores[piece], 1) for piece in pieces if piece in scores
            ]
            edges += (
                []
                if text[end - 1] in scores
                else [(1, unk_score, len(text[end - 1].encode()))]
            )
            paths = [
                (best_paths[end - length][0] + score, best_paths[end - length][1] + n)
                for length, score, n in edges
            ]
            best_paths.append(max(paths, key=lambda path: path[0]))
        return best_paths[-1][1]

    texts = read_table(tiny_dir, "documents").set_index("doc_id").text
    assert (
        dict(queries.token_counts(spark, tiny_dir).collect())
        == texts.map(count_viterbi_tokens).to_dict()
    )


def test_handles_edge_case_rows(spark, model_path, encoder):
    actual = with_token_counts(
        add_stale_columns(make_corpus(spark, make_edge_case_rows()), "n_tokens"),
        str(model_path),
    ).collect()
    assert [row.n_tokens for row in actual] == [
        len(encoder.encode(row[1] or "")) for row in make_edge_case_rows()
    ]
    assert (
        preserves_extra_columns(actual)
        and with_token_counts(make_corpus(spark, []), str(model_path)).collect() == []
    )
