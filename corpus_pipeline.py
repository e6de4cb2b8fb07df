"""Corpus pipeline: quality filtering, near and substring deduplication, mixing and tokenization.

Each stage takes the session, the previous stage's output and the source directory. Every stage
except the last preserves its input columns, even those whose names collide with an operator's,
and recomputes ``n_chars`` from the text. See the operators' docstrings for how null, empty and
duplicate rows are handled. Empty input produces empty output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import bpe, quality, queries, simhash, substrings
from daybook.session import get_shared_folder

_OPERATOR_INPUT_COLUMNS = ("doc_id", "text", "source")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop short, repetitive or heavily stripped docs."""
    evaluated = quality.apply_quality_rules(_pack_extra_columns(docs))
    return _unpack_extra_columns(evaluated.filter("kept"), "clean_text", docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the row with the smallest id in each group."""
    return _unpack_extra_columns(
        simhash.drop_near_duplicates(_pack_extra_columns(docs)), "text", docs
    )


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that occur in an earlier document, and drop documents this empties."""
    cleaned = substrings.remove_repeated_passages(_pack_extra_columns(docs))
    is_fully_removed = (cleaned.n_removed > 0) & (cleaned.n_removed == cleaned.n_words)
    return _unpack_extra_columns(cleaned.filter(~is_fully_removed), "clean_text", docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document appears once per time it is sampled."""
    return _unpack_extra_columns(
        queries.build_training_mix(_pack_extra_columns(docs)).texts(), "text", docs
    )


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids, with digests of the ids and of the decoded text."""
    encoded = bpe.encode(
        docs, queries.tokenizer_path(queries.WORD_TOKENIZER), with_decoded=True
    )
    return encoded.select(
        "doc_id", "n_tokens", *queries.token_digests(), "source", "token_ids"
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", simhash_near_dedup),
    ("substring_dedup", substring_dedup),
    ("source_mixing", source_mixing),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet.

    Outputs go to ``work_dir``, which must be new and defaults to a directory in the shared folder.
    """
    work_dir = work_dir or f"{get_shared_folder(spark)}/corpus-{uuid.uuid4()}"
    docs = queries.read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select the operator input columns and pack the rest into a struct to avoid collisions."""
    extra_columns = [
        name for name in docs.columns if name not in _OPERATOR_INPUT_COLUMNS
    ]
    quoted = (f"`{name.replace('`', '``')}`" for name in extra_columns)
    return docs.select(*_OPERATOR_INPUT_COLUMNS, F.struct(*quoted).alias("others"))


def _unpack_extra_columns(
    packed: DataFrame, text_column: str, docs: DataFrame
) -> DataFrame:
    columns = {name: packed[name] for name in _OPERATOR_INPUT_COLUMNS} | {
        "text": packed[text_column]
    }
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.length(text_column).cast(docs.schema["n_chars"].dataType)
    return packed.select(
        *(columns.get(name, packed.others[name]).alias(name) for name in docs.columns)
    )
