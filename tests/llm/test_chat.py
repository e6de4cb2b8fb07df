"""Test chat formatting against hand-computed output and exact round trips, using synthetic data."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from daybook.llm import chat, queries, spread
from tests.llm.support import EDGE_CASE_TEXTS, digest, runs_python
from tests.support import to_multiset, get_physical_plan, records, list_shuffle_files

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PART_SCHEMA = ", ".join(
    f"{name}: {data_type}" for name, data_type in chat.PART_FIELDS.items()
)


def formatted(spark, turns: list[tuple], **options) -> list[dict]:
    schema = (
        f"conv_id bigint, turn bigint, role string, parts array<struct<{PART_SCHEMA}>>"
    )
    turns_df = spark.createDataFrame(
        [(1, i, *turn) for i, turn in enumerate(turns)], schema
    )
    return records(chat.format_conversations(turns_df, **options).orderBy("segment"))


def text(content: str | None) -> dict:
    return {"type": "text", "text": content}


def expected_digests(rows: list[tuple]) -> Counter:
    def sort_key(row: tuple) -> tuple:
        _, turn, role, content = row
        return turn is None, turn or 0, role is None, role or "", content or ""

    conversations = defaultdict(list)
    for conv_id, _, role, content in sorted(rows, key=sort_key):
        conversations[conv_id].append((role or "", content or ""))
    result = Counter()
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{content}\n" for role, content in turns)
        loss_text = "".join(content for role, content in turns if role == "assistant")
        result[
            conv_id, len(turns), digest(transcript), len(loss_text), digest(loss_text)
        ] += 1
    return result


def test_formats_each_part_type(spark):
    image = {"type": "image", "uri": "cat.png", "width": 57, "height": 28}
    audio = {"type": "audio", "uri": "purr.wav", "seconds": 1.01}
    document = {"type": "document", "uri": "care.pdf", "pages": 2}
    (actual,) = formatted(
        spark,
        [
            ("user", [text("😀 see"), image, audio]),
            ("assistant", [text("Read "), document, text("!")]),
        ],
    )
    assert actual["formatted"] == (
        "<|im_start|>user<|im_sep|>😀 see<|image|><|audio|><|im_end|>"
        "<|im_start|>assistant<|im_sep|>Read <|document|>!<|im_end|>"
    )
    assert actual["loss_spans"] == [
        {"start": 90, "length": 5},
        {"start": 107, "length": 1},
    ]
    assert [tuple(attachment.values()) for attachment in actual["attachments"]] == [
        (31, "image", "cat.png", 3),
        (40, "audio", "purr.wav", 26),
        (95, "document", "care.pdf", 512),
    ]
    assert (actual["n_turns"], actual["attachment_tokens"]) == (2, 541)


def test_handles_null_and_malformed_parts(spark):
    invalid_media = [
        {"type": "image", "width": -4},
        {"type": "audio", "seconds": float("nan")},
    ]
    split_marker = [text("<"), None, text(None), {"type": "poem", "text": "|image|>"}]
    (actual,) = formatted(
        spark, [(None, None), ("a", []), ("b", split_marker), ("c", invalid_media)]
    )
    assert actual["formatted"] == (
        "<|im_start|><|im_sep|><|im_end|><|im_start|>a<|im_sep|><|im_end|>"
        "<|im_start|>b<|im_sep|><\\|image|><|im_end|>"
        "<|im_start|>c<|im_sep|><|image|><|audio|><|im_end|>"
    )
    assert (actual["n_turns"], actual["attachment_tokens"], actual["loss_spans"]) == (
        4,
        2,
        [],
    )


def test_splits_long_conversation_into_segments(spark):
    turns = [("assistant", [text(str(i))]) for i in range(25)]
    segments = formatted(spark, turns, segment_turns=10)
    assert [segment["n_turns"] for segment in segments] == [10, 10, 5]
    (unsplit,) = formatted(spark, turns)
    assert "".join(segment["formatted"] for segment in segments) == unsplit["formatted"]


def test_splits_conversation_with_null_id_and_duplicate_turn_numbers(spark):
    roles = "user", "assistant", None
    rows = [
        (None, [0, 1, None][i % 3], roles[i % 7 % 3], str(i % 50)) for i in range(1500)
    ]
    turns = spark.createDataFrame([*rows, (1, 0, "user", "alone")], TURN_SCHEMA)
    sizes = to_multiset(
        chat.format_conversations(chat.with_text_parts(turns)).select("n_turns")
    )
    assert max(sizes) == (256,)
    digests = queries.conversation_digests(turns).drop("formatted_chars")
    assert to_multiset(digests) == expected_digests(turns.collect())


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_whole_flag_marks_single_segment_conversations(
    spark, monkeypatch, no_broadcast, broadcast_rows
):
    monkeypatch.setattr(spread, "MAX_BROADCAST_ROWS", broadcast_rows)
    turn_numbers = {
        1: [0, 255],
        2: [255, 256],
        3: [300],
        4: [7] * 256,
        5: [7] * 257,
        None: [0, None],
    }
    rows = [
        (key, turn, "assistant", f"{turn}")
        for key, numbers in turn_numbers.items()
        for turn in numbers
    ]
    turns = spark.createDataFrame(rows, TURN_SCHEMA)
    flags = to_multiset(
        chat.format_conversations(chat.with_text_parts(turns)).select(
            "conv_id", "whole"
        )
    )
    unsplit = [(key, True) for key in (1, 3, 4)]
    split = [(key, False) for key in (2, 5, None)]
    assert flags == Counter(unsplit + 2 * split)
    digests = queries.conversation_digests(turns)
    assert to_multiset(digests.drop("formatted_chars")) == expected_digests(rows)


def test_short_conversations_are_shuffled_once(spark):
    rng = random.Random(3)
    rows = [
        (i // 4, i % 4, "assistant", rng.randbytes(20_000).hex()) for i in range(80)
    ]
    files_before = list_shuffle_files(spark)
    digests = queries.conversation_digests(spark.createDataFrame(rows, TURN_SCHEMA))
    assert len(digests.collect()) == 20
    shuffled_bytes = sum(
        file.stat().st_size for file in list_shuffle_files(spark) - files_before
    )
    assert 0.9 < shuffled_bytes / sum(len(content) for *_, content in rows) < 1.2


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(7)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "x",
        "<\\",
        chat.TURN_START,
        chat.ROLE_END,
        chat.TURN_END,
    ]
    adversarial_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(900)
    ]
    roles = ["user", "assistant", "assistant", None, "", "<|im_sep|>assistant", "a\nb<"]
    rows = [
        (
            rng.choice([1, 1, 2, -3, None]),
            rng.choice([None, *range(-9, 600, 7)]),
            role,
            content,
        )
        for content in [*adversarial_texts, *EDGE_CASE_TEXTS, "long " * 100_000]
        for role in rng.sample(roles, 1)
    ]
    rows += rows[:20]
    conflicting_columns = {
        name: F.lit(0) for name in ("parts", "segment", "number", "index", "formatted")
    }
    turns = spark.createDataFrame(rows, TURN_SCHEMA).withColumns(conflicting_columns)
    digests = queries.conversation_digests(turns)
    assert to_multiset(digests.drop("formatted_chars")) == expected_digests(rows)


def test_handles_empty_input(spark):
    assert queries.conversation_digests(
        spark.createDataFrame([], TURN_SCHEMA)
    ).isEmpty()


def test_sample_round_trips_without_python_udfs(spark, sample_dir):
    turns = queries.read_corpus(spark, sample_dir, "conversations")
    digests = queries.conversation_digests(turns)
    assert not runs_python(get_physical_plan(digests))
    assert to_multiset(digests.drop("formatted_chars")) == expected_digests(
        turns.collect()
    )
