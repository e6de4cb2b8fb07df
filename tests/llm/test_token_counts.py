"""Test transducer token counts against SentencePiece and a naive BPE implementation."""

import random
from collections import Counter
from itertools import product
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import queries, token_counts
from daybook.llm.token_counts import TokenCountTransducer
from tests.llm.support import (
    run_with_conflicting_columns,
    create_corpus_df,
    make_edge_case_documents,
)
from tests.support import to_multiset

FRAGMENTS = [
    "<s>",
    "</s>",
    "<0x41>",
    " ",
    "     ",
    "▁",
    "\n",
    "the",
    "ing",
    "====",
    "0",
    "漢",
]


@pytest.fixture(scope="module")
def path() -> str:
    return queries.tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def model(path):
    return token_counts.load_model(Path(path).read_bytes())


def assert_counts_match_tokenizer(model, texts: list[str], chunk_chars: int) -> None:
    processor, transducer = model
    counts = transducer.count(
        [processor.normalize(text) for text in texts], chunk_chars
    )
    assert counts.tolist() == [len(processor.encode(text)) for text in texts]


def reference_token_count(text: str, scores: dict[str, float]) -> int:
    tokens = list(text)
    while candidates := [
        i for i in range(len(tokens) - 1) if tokens[i] + tokens[i + 1] in scores
    ]:
        best = max(candidates, key=lambda i: scores[tokens[i] + tokens[i + 1]])
        tokens[best : best + 2] = [tokens[best] + tokens[best + 1]]
    return len(tokens)


@settings(max_examples=150, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text()).map("".join), min_size=1
    ),
    chunk_chars=st.integers(1, 40),
)
def test_counts_match_sentencepiece_for_any_text_and_chunk_size(
    model, texts, chunk_chars
):
    assert_counts_match_tokenizer(model, texts, chunk_chars)


def test_counts_concatenated_vocabulary_pieces(model):
    pieces = list(model[1].scores)
    random.Random(0).shuffle(pieces)
    assert_counts_match_tokenizer(
        model, ["".join(pieces[i : i + 40]) for i in range(0, len(pieces), 40)], 64
    )


@pytest.mark.parametrize("chunk_chars", [37, 256])
def test_counts_long_runs_with_unpredictable_chunk_states(model, chunk_chars):
    patterns = (" ", "=", "a", "-", "ab", "..!")
    runs = [
        "x" * prefix_len + pattern * 30_001
        for pattern in patterns
        for prefix_len in range(3)
    ]
    assert_counts_match_tokenizer(model, runs, chunk_chars)


@pytest.mark.parametrize("seed", range(6))
def test_handles_tied_and_out_of_order_merge_scores(seed, monkeypatch):
    monkeypatch.setattr(token_counts, "_TABLE_BITS", 6)
    rng = random.Random(seed)
    pieces = [
        "".join(chars) for size in range(2, 6) for chars in product("ab", repeat=size)
    ]
    scores = {piece: rng.randrange(8) for piece in ["a", "b", *rng.sample(pieces, 35)]}
    transducer = TokenCountTransducer(scores, max_states=20)
    for _ in range(3):
        texts = ["".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(50)]
        assert transducer.count(texts, 7).tolist() == [
            reference_token_count(text, scores) for text in texts
        ]


def test_counts_edge_case_documents_in_spark(spark, path, model):
    rows = make_edge_case_documents()
    results = run_with_conflicting_columns(
        lambda df: token_counts.count_tokens(df, path),
        create_corpus_df(spark, rows),
        "n_tokens",
    )
    assert Counter((row["doc_id"], row["n_tokens"]) for row in results) == Counter(
        (doc_id, len(model[0].encode(text or ""))) for doc_id, text, _ in rows
    )


def test_handles_empty_input(spark, path):
    assert token_counts.count_tokens(create_corpus_df(spark, []), path).isEmpty()


def test_report_matches_sentencepiece(spark, sample_dir, model):
    rows = queries.read_corpus(spark, sample_dir).select("doc_id", "text").collect()
    expected = [
        (doc_id, len(text.encode()), len(model[0].encode(text)))
        for doc_id, text in rows
    ]
    assert to_multiset(queries.document_token_counts(spark, sample_dir)) == Counter(
        (*row, row[2] > 4096) for row in expected
    )
