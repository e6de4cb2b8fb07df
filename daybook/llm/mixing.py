"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size word blocks.

Each source's documents are concatenated in seeded order, repeated once per allowed epoch, and split
into blocks. Successive blocks get the quotients ``target / 1``, ``target / 3``, ``target / 5`` and
so on, and positions in the mix are allocated in descending quotient order. Any contiguous range of
positions therefore approximates the target proportions. A shard is one such range, and its integer
quotas are the positions allocated to each source. Seeded sampling then fills each quota with blocks.

Sources, quotients and documents all stay in Spark, so this scales to many sources or one huge one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.numbers import divide_toward_zero
from daybook.llm.spread import (
    join_lookup,
    find_skewed_groups,
    with_group_row_number,
    with_running_totals,
    unique_column_name,
)
from daybook.llm.text import first_words, words
from daybook.operators.numbering import number_rows
from daybook.session import checkpoint, get_shuffle_partitions

# The default block size is the largest, up to this cap, that averages BLOCKS_PER_SOURCE per source.
MAX_BLOCK_WORDS = 2048
BLOCKS_PER_SOURCE = 256

# A prime larger than any block count, so its multiples modulo the count permute the blocks.
_STRIDE = 2**61 - 1

_BLOCKS_AT_ONCE = 4096


@dataclass(frozen=True)
class MixResult:
    """Three views of a source mix.

    - ``quotas``: the number of ``blocks`` per ``source`` and ``shard``
    - ``pieces``: the spans that fill each block position (``place``) of a ``shard``: ``n_words``
      starting at ``first_word`` of a ``document``, placed at word ``offset`` within the block
    - ``documents``: the input with ``size``, ``source_size``, ``target`` and ``taken``, in words
    """

    block_words: int
    quotas: DataFrame
    pieces: DataFrame
    documents: DataFrame

    def texts(self) -> DataFrame:
        """Return one row per sampled document and epoch, truncating partially sampled text."""
        epoch_col = unique_column_name(self.documents, "epoch")
        epochs = F.sequence(
            F.lit(0), divide_toward_zero(F.col("taken") - 1, F.col("size"))
        )
        remaining_words = F.col("taken") - F.col(epoch_col) * F.col("size")
        text = F.when(remaining_words >= F.col("size"), F.col("text")).otherwise(
            first_words("text", remaining_words)
        )
        sampled = self.documents.filter(F.col("taken") > 0).withColumn(
            epoch_col, F.explode(epochs)
        )
        return sampled.withColumn("text", text).drop(epoch_col)


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = documents.select("source", F.isnull("source").alias("unnamed")).distinct()
    ranked = number_rows(sources, ["unnamed", "source"], "rank", after=-1)
    weight = F.lit(list(weights))[(F.col("rank") % len(weights)).cast("int")]
    return ranked.select("source", weight.alias("weight"))


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = 3,
    block_words: int | None = None,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixResult:
    """Sample ``fraction`` of the words in ``documents``, allocated across sources by ``weights``.

    ``weights`` has one (``source``, ``weight``) row per source. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed to the other sources by
    weight. A source meets its target to within about one block. Its documents' repeat counts differ
    by at most one, and at most one is truncated. The result depends only on the rows and the seed.

    A null source is treated as its own source. Sources without a positive weight are not sampled.
    Null or empty texts have size 0 and are never sampled. ``doc_id`` may be null or duplicated.
    Rows with identical id, source and text each count, and are concatenated into one ``document``
    in ``pieces``. Quotient ties go to the source that sorts first. Empty input gives an empty mix.
    """
    if fraction < 0 or max_epochs < 1 or shard_blocks < 1 or (block_words or 1) < 1:
        raise ValueError(
            "share must not be negative, and epochs and sizes must be positive"
        )
    doc_offsets = _assign_document_offsets(documents, seed)
    source_key = {"source": F.col("source")}
    sources = doc_offsets.groupBy("source").agg(
        F.sum("length").alias("source_size"), F.min("start").alias("source_start")
    )
    weights = weights.select("source", F.col("weight").cast("double"))
    sources = checkpoint(join_lookup(sources, weights, source_key))
    n_sources, total_words = sources.select(
        F.count("*"), F.zeroifnull(F.sum("source_size"))
    ).first()
    budget = fraction * total_words
    auto_block_words = int(budget / max(n_sources, 1) / BLOCKS_PER_SOURCE)
    block_words = block_words or min(max(auto_block_words, 1), MAX_BLOCK_WORDS)

    sources = _allocate_source_targets(sources, budget, max_epochs)
    doc_offsets = checkpoint(
        join_lookup(doc_offsets, sources, source_key, salt=F.col("document"))
    )
    skewed_groups = find_skewed_groups(doc_offsets.select("document", "count"))
    candidates = _split_into_blocks(
        doc_offsets, max_epochs, block_words, crowded=skewed_groups is not None
    )
    quotas = checkpoint(
        _allocate_shard_quotas(candidates, round(budget / block_words), shard_blocks)
    )
    pieces = candidates.join(
        _select_blocks(quotas, seed), ["source_start", "block"]
    ).select("shard", "place", "offset", "source", "document", "first_word", "n_words")
    return MixResult(
        block_words,
        quotas.select("shard", "source", F.size("places").alias("blocks")),
        pieces,
        _with_sampled_word_counts(documents, doc_offsets, pieces, skewed_groups),
    )


def _document_key() -> Column:
    return F.struct(
        "doc_id", F.xxhash64(F.isnull("source"), "source", "text").alias("content")
    )


def _assign_document_offsets(documents: DataFrame, seed: int) -> DataFrame:
    """Compute each document's global ``start`` word offset, ordered by source and seeded hash."""
    word_count = F.size(words("text")).cast("bigint")
    doc_lengths = (
        documents.select(
            "source", _document_key().alias("document"), word_count.alias("size")
        )
        .groupBy("source", "document")
        .agg(F.max("size").alias("size"), F.count("*").alias("count"))
        .withColumn("length", F.col("size") * F.col("count"))
    )
    sort_keys = ["source", F.xxhash64(F.lit(seed), "document"), "document"]
    return checkpoint(with_running_totals(doc_lengths, sort_keys, start="length"))


def _allocate_source_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, subject to per-source caps, using closed-form water-filling.

    Sources saturate in order of cap-to-weight ratio. For each source, assuming that exactly the
    preceding ones are saturated gives the words per unit weight for the rest. A wrong assumption
    can only underestimate this rate, so the maximum is the correct one.
    """
    sources = sources.withColumn("cap", F.col("source_size") * max_epochs)
    weighted = sources.filter(F.col("weight") > 0)
    (total_cap,) = weighted.select(F.zeroifnull(F.sum("cap"))).first()
    cap_ratio_desc = [-F.col("cap") / F.col("weight"), "source"]
    suffix_sums = with_running_totals(
        weighted, cap_ratio_desc, later_caps="cap", later_weights="weight"
    )
    earlier_caps = total_cap - F.col("later_caps") - F.col("cap")
    candidate_rate = (budget - earlier_caps) / (
        F.col("later_weights") + F.col("weight")
    )
    (rate,) = suffix_sums.select(F.zeroifnull(F.max(candidate_rate))).first()
    target = F.when(
        F.col("weight") > 0, F.least("cap", rate * F.col("weight"))
    ).otherwise(0.0)
    return sources.select(
        "source", "source_size", "source_start", target.alias("target")
    )


def _split_into_blocks(
    doc_offsets: DataFrame, max_epochs: int, block_words: int, crowded: bool
) -> DataFrame:
    """Split documents at block boundaries, returning one row per document, epoch and ``block``.

    ``source_start`` is unique among non-empty sources and serves as the source key downstream.
    ``crowded`` indicates skew from duplicate rows collapsing into one huge document, in which case
    block ranges are repartitioned across tasks.
    """
    doc_start = (
        F.col("epoch") * F.col("source_size") + F.col("start") - F.col("source_start")
    )
    doc_end = doc_start + F.col("length")
    first_block, last_block = (
        divide_toward_zero(offset, block_words) for offset in (doc_start, doc_end - 1)
    )
    block_ranges = (
        doc_offsets.filter((F.col("length") > 0) & (F.col("target") > 0))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn(
            "run",
            F.explode(F.sequence(first_block, last_block, F.lit(_BLOCKS_AT_ONCE))),
        )
    )
    if crowded:
        block_ranges = block_ranges.repartition(
            get_shuffle_partitions(doc_offsets.sparkSession), "source_start", "run"
        )
    blocks = F.sequence(
        "run", F.least(F.col("run") + (_BLOCKS_AT_ONCE - 1), last_block)
    )
    block_start = F.col("block") * block_words
    piece_start = F.greatest(doc_start, block_start)
    return block_ranges.withColumn("block", F.explode(blocks)).withColumns(
        {
            "offset": piece_start - block_start,
            "first_word": piece_start - doc_start,
            "n_words": F.least(doc_end, block_start + block_words) - piece_start,
        }
    )


def _allocate_shard_quotas(
    candidates: DataFrame, places: int, shard_blocks: int
) -> DataFrame:
    """Return each source's positions (``places``) per shard and its total in earlier shards."""
    quotient = F.col("target") / (2 * F.col("block") + 1)
    block_priorities = candidates.filter(F.col("offset") == 0).select(
        "source", "source_start", "block", (-quotient).alias("bid")
    )
    ranked = number_rows(
        block_priorities, ["bid", "source_start", "block"], "rank", after=-1
    )
    shard = divide_toward_zero(F.col("rank"), shard_blocks).alias("shard")
    return (
        ranked.filter(F.col("rank") < places)
        .groupBy(shard, "source", "source_start")
        .agg(
            F.sort_array(F.collect_list(F.col("rank") % shard_blocks)).alias("places"),
            F.min("block").alias("won_before"),
        )
    )


def _select_blocks(quotas: DataFrame, seed: int) -> DataFrame:
    """Assign each position a ``block`` from a seeded permutation of its source's leading blocks."""
    totals = quotas.groupBy("source_start").agg(F.sum(F.size("places")).alias("won"))
    with_totals = join_lookup(
        quotas, totals, {"source_start": F.col("source_start")}, salt=F.col("shard")
    )
    index_in_source = (F.col("won_before") + F.col("index")).cast("decimal(18,0)")
    block = F.pmod(
        index_in_source * _STRIDE + F.xxhash64(F.lit(seed), "source"), F.col("won")
    )
    return with_totals.select(
        "*", F.posexplode("places").alias("index", "place")
    ).select("shard", "place", "source_start", block.cast("bigint").alias("block"))


def _with_sampled_word_counts(
    documents: DataFrame,
    doc_offsets: DataFrame,
    pieces: DataFrame,
    skewed_groups: DataFrame | None,
) -> DataFrame:
    """Add each row's sampled word count, allocating words to duplicate rows sequentially."""
    key_col, copy_index_col, stats_col = (
        unique_column_name(documents, base_name)
        for base_name in ("key", "copy", "facts")
    )
    sampled_counts = pieces.groupBy("document").agg(F.sum("n_words").alias("taken"))
    doc_stats = doc_offsets.join(sampled_counts, "document", "left").select(
        F.col("document").alias(key_col),
        F.struct("size", "length", "source_size", "target", "taken").alias(stats_col),
    )
    keyed = documents.withColumn(key_col, _document_key())
    if skewed_groups is None:
        # An unsalted join reuses the row numbering's partitioning, so texts are not shuffled again.
        numbered = with_group_row_number(
            keyed, [key_col], [key_col], copy_index_col, None
        ).join(doc_stats, key_col, "left")
    else:
        numbered = with_group_row_number(
            keyed,
            [key_col],
            [key_col],
            copy_index_col,
            skewed_groups.withColumnRenamed("document", key_col),
        )
        numbered = join_lookup(
            numbered, doc_stats, {key_col: F.col(key_col)}, salt=F.col(copy_index_col)
        )
    stats = F.col(stats_col)
    remainder = stats.taken % stats.length - F.col(copy_index_col) * stats.size
    sampled_words = divide_toward_zero(stats.taken, stats.length) * stats.size
    sampled_words += F.least(F.greatest(remainder, F.lit(0)), stats.size)
    new_columns = {name: stats[name] for name in ("size", "source_size", "target")}
    new_columns["taken"] = F.when(stats.taken > 0, sampled_words).otherwise(0)
    return numbered.withColumns(new_columns).drop(key_col, copy_index_col, stats_col)
