"""Tests for token ID parity with the SentencePiece library and encode/decode round trips."""

from __future__ import annotations

import os
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from quartercast.llm import pieces
from quartercast.llm.frames import create_arrow_dataframe
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, make_text_batch


@pytest.fixture(scope="module")
def model():
    return pieces.PieceModel.load()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL))
    )


def make_unigram_model(seed: int, collapse_whitespace: bool) -> ModelProto:
    """Build a synthetic unigram model with overlapping pieces and random scores."""
    rng, model = Random(seed), ModelProto()
    model.normalizer_spec.remove_extra_whitespaces = collapse_whitespace
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    multi_char_pieces = {
        "".join(rng.choices("ab▁c", k=rng.randint(2, 5))) for _ in range(60)
    }
    for piece in sorted(multi_char_pieces | set("ab▁")):
        model.pieces.add(piece=piece, score=-rng.randrange(1, 2**14) / 2**10)
    return model


def test_output_links_list_all_pieces_ending_at_position():
    automaton = pieces.PieceAutomaton(["he", "she", "hers", "e"])
    state = 0
    matches = []
    for character in "ushe":
        state = automaton.step(state, character)
    while state:
        matches.append(automaton.piece[state])
        state = automaton.output[state]
    assert matches == ["she", "he", "e"]


def test_sample_token_ids_match_sentencepiece(model, library, data_dir):
    texts = pq.read_table(data_dir / "sf0.001" / "documents.parquet")[
        "text"
    ].to_pylist()
    assert model.encode(make_text_batch(texts)).to_pylist() == library.encode(texts)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text(st.characters(codec="utf-8")) | st.text("ab =.-\n", max_size=80))
)
def test_arbitrary_text_round_trips_and_matches_sentencepiece(model, library, texts):
    encoded = model.encode(make_text_batch(texts))
    assert model.decode(encoded) == [text.encode() for text in texts]
    for text, ids in zip(texts, encoded.to_pylist()):
        assert "▁" in text or ids == library.encode(text)


@pytest.mark.parametrize("seed", range(6))
def test_unigram_segmentation_matches_sentencepiece(seed):
    model_bytes = make_unigram_model(seed, seed % 2 == 0).SerializeToString()
    rng = Random(seed)
    texts = [
        "".join(rng.choices("aaabbb  cz", k=rng.randrange(30))) for _ in range(200)
    ]
    expected = SentencePieceProcessor(model_proto=model_bytes).encode(texts)
    assert (
        pieces.PieceModel(model_bytes).encode(make_text_batch(texts)).to_pylist()
        == expected
    )


def test_best_path_returns_highest_scoring_segmentation():
    rng = Random(2)
    vocabulary = {"".join(rng.choices("ab", k=rng.randint(1, 4))) for _ in range(40)}
    scores = {piece: -rng.random() for piece in sorted(vocabulary)}

    def list_segmentations(text):
        prefixes = [piece for piece in scores if text.startswith(piece)]
        return [
            [p, *rest] for p in prefixes for rest in list_segmentations(text[len(p) :])
        ] or [[]]

    segmenter = pieces.Segmenter(scores, by_merging=False)
    for _ in range(50):
        text = "".join(rng.choices("ab", k=10))
        best_score = max(
            sum(map(scores.get, path)) for path in list_segmentations(text)
        )
        assert sum(map(scores.get, segmenter.best_path(text))) == pytest.approx(
            best_score
        )


def test_bpe_model_supports_score_based_segmentation(model, library):
    texts = make_text_batch(["unbelievable tokenisers"])
    score_model = pieces.PieceModel.load(by_scores=True)
    bpe_score, best_score = (
        sum(map(library.get_score, m.encode(texts)[0].as_py()))
        for m in (model, score_model)
    )
    assert (
        best_score > bpe_score
        and score_model.decode(score_model.encode(texts)) == texts.values
    )


def test_rejects_model_with_user_defined_pieces():
    model = make_unigram_model(0, False)
    model.pieces.add(piece="<mask>", type=ModelProto.SentencePiece.USER_DEFINED)
    with pytest.raises(ValueError, match="only plain"):
        pieces.PieceModel(model.SerializeToString())


def test_edge_case_rows_round_trip_through_spark(spark, model):
    encoded_df = pieces.encode(
        make_documents_df(spark, EDGE_CASE_ROWS),
        model,
        keep=["doc_id", "n_tokens", "a.b"],
    )
    decoded_rows = pieces.decode(
        encoded_df, model, keep=["doc_id", "n_tokens", "round_trips"]
    ).collect()
    assert [(row.doc_id, row.text) for row in decoded_rows] == [
        (n, text or "") for n, text in EDGE_CASE_ROWS
    ]
    assert all(
        row.round_trips and bool(row.n_tokens) == bool(row.text) for row in decoded_rows
    )
    assert (
        pieces.decode(
            pieces.encode(make_documents_df(spark, []), model), model
        ).collect()
        == []
    )


def test_decodes_null_control_and_invalid_token_ids(spark, model):
    # Token ID 258 is the byte 0xFF, chosen because it is invalid UTF-8.
    rows = [(None,), ([],), ([1, 2],), ([None],), ([-1],), ([2**40],), ([258],)]
    decoded_df = pieces.decode(
        create_arrow_dataframe(spark, rows, "token_ids array<long>"), model, keep=[]
    )
    assert [row.text for row in decoded_df.collect()] == [
        "",
        "",
        "",
        "⁇ ",
        "⁇ ",
        "⁇ ",
        "�",
    ]
