"""Queries that run each operator with production settings on a full table in a source directory.

Most results are reports containing sizes and digests instead of the texts and token ids that the
operators return, so two runs can be compared without reading their full output.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import (
    bpe,
    chat,
    embeddings,
    mixing,
    quality,
    sharding,
    simhash,
    substrings,
    token_counts,
    toxicity,
)
from daybook.llm.text import null_to_empty, utf8_size, words

SHARDS = 24
RECORD_HEADER_BYTES = 8
FOLDS = 5
CONTEXT_TOKENS = 4096
SOURCE_WEIGHTS = (1, 2, 3)
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_corpus(
    spark: SparkSession, source_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def shard_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's shard and slot, keyed by id, and its shard after adding one shard.

    Null text has the same size and checksum as empty text.
    """
    records = read_corpus(spark, source_dir).select(
        "doc_id",
        (utf8_size("text") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(null_to_empty("text").cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = sharding.assign_shards(records, SHARDS, ties=["size", "text_crc32"])
    return sharded.withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", SHARDS + 1)
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's text metrics, per-source boilerplate statistics and quality flags."""
    return quality.apply_quality_rules(read_corpus(spark, source_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "depleted", "removed_share"),
        F.size("removed_lines").cast("bigint").alias("n_removed_lines"),
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's toxicity score and nearest example, holding out one fold of labels."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(False)
    )
    documents = read_corpus(spark, source_dir)
    train_labels = read_corpus(spark, source_dir, "labels").filter(~is_held_out)
    nearest = F.get("evidence", 0)
    return (
        toxicity.fit_toxicity(documents, train_labels)
        .score(documents)
        .select(
            "doc_id",
            is_held_out.alias("held_out"),
            "score",
            (F.col("score") >= 0.5).cast("int").alias("predicted"),
            nearest.doc_id.alias("nearest_example"),
            nearest.cosine.alias("nearest_cosine"),
        )
    )


def embedding_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each vector's edge count at cosine similarity >= 0.9, component and ``kept`` flag."""
    grouped = embeddings.group_similar_vectors(
        read_corpus(spark, source_dir, "embeddings"), 0.9
    )
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def document_token_counts(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    model_path = tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return token_counts.count_tokens(read_corpus(spark, source_dir), model_path).select(
        "doc_id",
        utf8_size("text").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and component at Hamming distance <= 4."""
    grouped = simhash.group_near_duplicates(read_corpus(spark, source_dir))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return grouped.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def bpe_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    tokenizer_file = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    encoded = bpe.encode(
        read_corpus(spark, source_dir), tokenizer_file, with_decoded=True
    )
    return encoded.select("doc_id", "n_tokens", *token_digests())


def token_digests() -> list[Column]:
    """Return SHA-256 digest columns for an encoded document's token ids and decoded text."""
    return [
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    ]


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text turns, then hash the turns and loss text parsed back from the output.

    Single-row conversations are hashed without another shuffle. Hashing needs the whole input as
    one value, so the rows of longer conversations are aggregated, but only in this final step.
    """
    segments = chat.format_conversations(chat.with_text_parts(turns))
    lines = F.transform(
        chat.parse_turns(segments.formatted),
        lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n")),
    )
    parsed = segments.withColumn("lines", lines).select(
        "conv_id",
        "segment",
        "overflow",
        "whole",
        F.size("lines").alias("n_turns"),
        F.array_join("lines", "").alias("transcript"),
        chat.extract_loss_text(segments.formatted, segments.loss_spans).alias("loss"),
        F.length("formatted").alias("formatted_chars"),
    )

    def concat_segments(text_col: str) -> Column:
        sorted_segments = F.sort_array(
            F.collect_list(F.struct("segment", "overflow", text_col))
        )
        return F.array_join(sorted_segments[text_col], "").alias(text_col)

    sums = (F.sum(name).alias(name) for name in ("n_turns", "formatted_chars"))
    split_conversations = parsed.filter(~F.col("whole")).groupBy("conv_id")
    reassembled = split_conversations.agg(
        concat_segments("transcript"), concat_segments("loss"), *sums
    )
    return reassembled.union(parsed.filter("whole").select(reassembled.columns)).select(
        "conv_id",
        "n_turns",
        F.sha2("transcript", 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def formatted_chats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Format conversations as marked-up training texts with loss masks."""
    turns = read_corpus(spark, source_dir, "conversations")
    return chat.format_conversations(chat.with_text_parts(turns))


def build_training_mix(documents: DataFrame) -> mixing.MixResult:
    """Build a mix targeting the input's word count, with source weights cycling through 1, 2, 3."""
    return mixing.mix_sources(
        documents, mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, with its source's size and target."""
    mix = build_training_mix(read_corpus(spark, source_dir))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def substring_removals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove word 13-grams seen in earlier documents; return word counts and clean text digests."""
    cleaned = substrings.remove_repeated_passages(read_corpus(spark, source_dir))
    clean_digest = F.sha2(F.concat_ws(" ", words("clean_text")), 256)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", clean_digest.alias("kept_sha256")
    )
