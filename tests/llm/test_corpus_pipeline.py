"""Test that each pipeline stage's changes propagate to the next stage's input."""

import random
from collections import Counter

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from daybook.llm import queries
from tests.llm.support import (
    create_corpus_df,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import records


def run_pipeline_stages(
    spark, rows: list[tuple], base_dir, *extra_columns: str
) -> dict[str, list[dict]]:
    documents = create_corpus_df(spark, rows).select(
        "*",
        F.length("text").cast("bigint").alias("n_chars"),
        *(F.lit(7).alias(x) for x in extra_columns),
    )
    documents.write.parquet(str(base_dir / "documents.parquet"))
    corpus_pipeline.run(spark, str(base_dir), str(base_dir / "work"))
    stages = {
        name: spark.read.parquet(str(base_dir / "work" / name))
        for name, _ in corpus_pipeline.STAGES
    }
    assert all(stage.dtypes == documents.dtypes for stage in list(stages.values())[:-1])
    return {name: records(stage) for name, stage in stages.items()}


def test_pipeline_handles_known_defects_edge_cases_and_conflicting_columns(
    spark, tmp_path
):
    rng = random.Random(11)
    original = generate_text(rng, 900)
    passage = generate_text(rng, 60, line_words=60)
    rows = [
        *(
            (i, f"{generate_text(rng, 80)}\nAll rights reserved.", "ab"[i % 2])
            for i in range(20)
        ),
        *((30, original, "a"), (31, original, "b"), (32, f"{original} edited", "a")),
        *((40 + i, f"{generate_text(rng, 300)} {passage}", "b") for i in range(2)),
        (42, passage, "c"),
        (50, "too short", "a"),
        *make_edge_case_documents(),
    ]
    conflicting_columns = (
        "kept",
        "clean_text",
        "size",
        "taken",
        "n_words",
        "others",
        "token_ids",
        "a.b",
    )
    filtered, deduped, trimmed, mixed, encoded = run_pipeline_stages(
        spark, rows, tmp_path, *conflicting_columns
    ).values()

    def get_doc_ids(stage: list[dict]) -> set:
        return {row["doc_id"] for row in stage if row["doc_id"] in range(100)}

    assert get_doc_ids(filtered) == {*range(20), 30, 31, 32, 40, 41, 42}
    assert not any("All rights" in row["text"] for row in filtered)
    assert get_doc_ids(deduped) == get_doc_ids(filtered) - {31, 32}
    assert len({row["text"] for row in deduped}) == len(deduped)
    assert get_doc_ids(trimmed) == get_doc_ids(deduped) - {42}
    assert [row["doc_id"] for row in trimmed if passage in row["text"]] == [40]
    assert Counter(row["doc_id"] for row in mixed)[30] == 3
    words_before, words_after = (
        sum(len(split_words(row["text"])) for row in stage)
        for stage in (trimmed, mixed)
    )
    assert abs(words_after - words_before) < 0.01 * words_before
    for row in (*filtered, *deduped, *trimmed, *mixed):
        assert row["n_chars"] == len(row["text"]) and all(
            row[name] == 7 for name in conflicting_columns
        )

    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.WORD_TOKENIZER))
    assert Counter((row["doc_id"], row["n_tokens"]) for row in encoded) == Counter(
        (row["doc_id"], len(tokenizer.encode(row["text"], add_special_tokens=False)))
        for row in mixed
    )


def test_handles_empty_corpus(spark, tmp_path):
    assert not any(run_pipeline_stages(spark, [], tmp_path).values())
