"""Test BPE encoding and decoding against the ``tokenizers`` library as a reference."""

import random
from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from daybook.llm import bpe, queries
from tests.llm.support import (
    run_with_conflicting_columns,
    create_corpus_df,
    digest,
    make_edge_case_documents,
)
from tests.support import to_multiset

FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|",
    "'s",
    "'LL",
    "aaa",
    "!!",
    *" \nΣé",
]


@pytest.fixture(scope="module")
def path() -> str:
    return queries.tokenizer_path(queries.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def by_library(path):
    tokenizer = Tokenizer.from_file(path)

    def round_trip(text: str | None) -> tuple[bytes, str]:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes(), tokenizer.decode(
            ids, skip_special_tokens=False
        )

    return round_trip


@pytest.fixture(scope="module")
def assert_agrees(path, by_library):
    codec = bpe.load_codec(Path(path).read_text(encoding="utf-8"))

    def assert_matches_reference(texts: list[str]) -> None:
        ids = codec.encode(pa.array(texts))
        actual = zip(ids.to_pylist(), codec.decode(ids).to_pylist())
        assert list(actual) == list(map(by_library, texts))

    return assert_matches_reference


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text()).map("".join), min_size=1)
)
def test_arbitrary_texts_match_reference(assert_agrees, texts):
    assert_agrees(texts)


def test_latin_and_sampled_unicode_characters_match_reference(assert_agrees):
    code_points = [
        *range(0x400),
        *range(0x400, 0xD800, 23),
        *range(0xE000, 0x110000, 211),
    ]
    assert_agrees(
        [f"a{chr(code_point)}1 {chr(code_point) * 2}.A" for code_point in code_points]
    )


def test_repeated_characters_and_long_words_match_reference(assert_agrees):
    runs = [
        unit * count
        for unit in ("a", "!", "ha", "😂")
        for count in (*range(1, 40), 50_001)
    ]
    rng = random.Random(0)
    letters = "".join(rng.choices("etaoinshr", k=200_000))
    mixed_runs = "".join(
        letter * rng.choice([1, 1, 2, 3, 71, 200]) for letter in letters[:3000]
    )
    assert_agrees([*runs, letters, mixed_runs])


def test_merge_table_applies_merges_and_rejects_invalid_order():
    table = bpe.MergeTable(np.array([(1, 1, 3), (3, 1, 4), (1, 2, 5)]))
    tokens, counts = table.apply(
        np.array([1, 1, 1, 1, 1, 1, 1, 2, 2]), np.array([5, 1, 3])
    )
    assert (tokens.tolist(), counts.tolist()) == ([3, 4, 1, 5, 2], [2, 1, 2])
    with pytest.raises(ValueError, match="later merge"):
        bpe.MergeTable(np.array([(3, 1, 4), (1, 1, 3)]))


def test_spark_round_trip_matches_reference_on_edge_cases(spark, path, by_library):
    rows = make_edge_case_documents()
    actual = run_with_conflicting_columns(
        lambda documents: bpe.decode(bpe.encode(documents, path), path),
        create_corpus_df(spark, rows),
        *("token_ids", "n_tokens", "decoded_text"),
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert (row["token_ids"], row["decoded_text"]) == by_library(row["text"])
        assert 4 * row["n_tokens"] == len(row["token_ids"])


def test_decode_handles_null_and_unknown_ids(spark, path, by_library):
    ids, text = by_library("two words")
    df = spark.createDataFrame([(None,), (b"\xff" * 4 + ids,)], "token_ids binary")
    assert set(to_multiset(bpe.decode(df, path).select("decoded_text"))) == {
        ("",),
        (text,),
    }


def test_encode_accepts_empty_input_and_rejects_unsupported_tokenizer(spark, path):
    assert bpe.encode(create_corpus_df(spark, []), path).isEmpty()
    with pytest.raises(ValueError, match="word ends"):
        bpe.encode(
            create_corpus_df(spark, []), queries.tokenizer_path("byte_bpe_50k.json")
        )


def test_round_trip_report_matches_reference(spark, sample_dir, by_library):
    rows = queries.read_corpus(spark, sample_dir).select("doc_id", "text").collect()
    expected = [(doc_id, *by_library(text)) for doc_id, text in rows]
    assert to_multiset(queries.bpe_round_trip(spark, sample_dir)) == Counter(
        (doc_id, len(ids) // 4, sha256(ids).hexdigest(), digest(text))
        for doc_id, ids, text in expected
    )
