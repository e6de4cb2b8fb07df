"""Test the CLI, the README example, invalid UTF-8 handling and recovery from executor loss."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from daybook.cli import main
from daybook.llm import bpe, queries, substrings, token_counts
from daybook.llm.__main__ import COMMANDS
from tests.llm.support import create_corpus_df
from tests.support import to_multiset, simulate_executor_loss, get_physical_plan


def test_command_writes_output(spark, sample_dir, tmp_path):
    main(
        [
            "formatted_chats",
            "--source-dir",
            sample_dir,
            "--output",
            f"{tmp_path}/chats",
        ],
        COMMANDS,
    )
    chats = spark.read.parquet(f"{tmp_path}/chats")
    turns = queries.read_corpus(spark, sample_dir, "conversations")
    assert chats.select(F.sum("n_turns")).first()[0] == turns.count()


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in COMMANDS
        if name not in ("embedding_duplicates", "formatted_chats")
    ],
)
def test_commands_tolerate_invalid_utf8(spark, tmp_path, name):
    # Synthetic input: a lone continuation byte and a truncated multi-byte sequence.
    invalid_text = F.repeat(F.lit(b"a\x80b caf\xc3 ").cast("string"), 40)
    df = spark.range(3).select(F.col("id").alias("doc_id"), invalid_text.alias("text"))
    df.withColumn("source", F.lit("a")).write.parquet(f"{tmp_path}/documents.parquet")
    df.selectExpr("doc_id", "doc_id % 2 AS toxic").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert to_multiset(COMMANDS[name](spark, str(tmp_path))).total() == 3


@pytest.mark.parametrize(
    "name",
    ["quality_verdicts", "shard_assignment", "simhash_groups", "substring_removals"],
)
def test_result_is_unchanged_after_shuffle_file_loss(
    spark, sample_dir, no_broadcast, name
):
    result = COMMANDS[name](spark, sample_dir)
    expected = to_multiset(result)
    assert simulate_executor_loss(spark) > 0
    assert to_multiset(result) == expected


def test_filter_does_not_duplicate_udf_evaluation(spark):
    documents = create_corpus_df(spark, [(1, "two words", None)])
    model, tokenizer = map(
        queries.tokenizer_path, (queries.PIECE_MODEL, queries.WORD_TOKENIZER)
    )
    for filtered in (
        token_counts.count_tokens(documents, model).filter("n_tokens > 0"),
        bpe.encode(documents, tokenizer).filter("n_tokens > 0"),
        substrings.remove_repeated_passages(documents).filter("n_removed < n_words"),
    ):
        assert get_physical_plan(filtered).count("ArrowEvalPython") == 1
        assert filtered.count() == 1


def test_readme_example_runs(spark, sample_dir, tmp_path):
    readme = Path(queries.__file__).with_name("README.md").read_text(encoding="utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    input_dirs = {"source_dir": sample_dir, "tokenizer_dir": queries.tokenizer_path("")}
    exec(example, {"spark": spark, "work_dir": tmp_path, **input_dirs})
    assert (
        spark.read.parquet(f"{tmp_path}/shards").select("shard").distinct().count()
        == 24
    )
