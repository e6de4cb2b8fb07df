"""Log template mining for error messages.

1. Values recognizable by regex are masked, which turns each message into a pattern.
2. Column and table names look like any other token, so they are inferred from the data. A position
   is variable if several patterns differ only in the token at that position, or if one of them
   already has a wildcard there. Masking variable positions makes more patterns match, so it repeats
   until none remain. A token is therefore masked only where its context supports it.
3. A rare template is merged into a frequent one if it matches it, or only adds leading or trailing
   tokens, such as a stack trace.

Positions are grouped by a hash of their surrounding tokens, so each iteration is linear in the
number of tokens. In the last step, a template is compared only with messages that have its rarest
token at the same position.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.skew import join_dimension, salted_join
from daybook.session import checkpoint

WILDCARD = "<*>"

# Values recognizable by regex: quoted strings, tokens containing a digit, and dotted names.
_QUOTED_PATTERN = r"""'[^']*+'|"[^"]*+\""""
_IDENTIFIER_PATTERN = r"(?<!-)[\p{L}_-]*+(?:\d|(?<=\w)\.\w)[\w.:/-]*(?<=\w)"
_VALUE_PATTERN = rf"(?U)(?<!\w)(?:{_QUOTED_PATTERN}|{_IDENTIFIER_PATTERN})"

# A position is considered variable once it has this many distinct tokens.
MIN_WORDS_IN_PLACE = 4
# Forms of "to be". The next token says what happened, so cardinality alone can't make it variable.
_COPULAS = ("is", "are", "was", "were", "be", "been", "being")
# A template's extensions are merged into it only if it is at least this many times as frequent.
MIN_STEM_RATIO = 10


def mask_values(text: Column) -> Column:
    """Mask recognizable values throughout ``text`` and normalize whitespace to single spaces."""
    masked = F.regexp_replace(text, _VALUE_PATTERN, WILDCARD)
    return _collapse_wildcards(F.trim(F.regexp_replace(masked, r"\s+", " ")))


def _collapse_wildcards(text: Column) -> Column:
    """Collapse consecutive wildcards so that value lists of any length match."""
    wildcard = re.escape(WILDCARD)
    return F.regexp_replace(text, f"{wildcard},? (?={wildcard})", "")


def learn_templates(
    patterns_df: DataFrame,
    text_col: str,
    weight_col: str,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Reduce patterns to one row per template. ``text_col`` must be unique and non-null.

    ``weight_col`` holds each row's message count, and ``merge_fn`` aggregates rows with the same
    text into one. The loop terminates because every iteration but the last masks a token.
    """
    patterns_df = _with_ids(patterns_df)
    while not (
        rewrites_df := checkpoint(_mask_variable_positions(patterns_df, text_col))
    ).isEmpty():
        patterns_df = _with_ids(
            merge_fn(_apply_rewrites(patterns_df, text_col, rewrites_df))
        )
    templates_df = _apply_rewrites(
        patterns_df, text_col, _find_common_stems(patterns_df, text_col, weight_col)
    )
    return merge_fn(
        templates_df.withColumn(text_col, _collapse_wildcards(F.col(text_col)))
    )


def _mask_variable_positions(patterns_df: DataFrame, text_col: str) -> DataFrame:
    """Return the masked text as ``_new`` for each pattern with a literal at a variable position."""
    token = F.col("word")
    pattern_window = Window.partitionBy("_id")
    is_literal = token != WILDCARD
    prev_token = F.lag(token, 1, "").over(pattern_window.orderBy("position"))
    tokens_df = checkpoint(
        _places(patterns_df.select("_id", F.split(text_col, " ").alias("words")))
        .withColumns(
            {
                "context": F.bit_xor(_token_position_hash())
                .over(pattern_window)
                .bitwiseXOR(_token_position_hash()),
                "has_context": F.count_if(is_literal).over(pattern_window)
                > is_literal.cast("int"),
                "tells": F.lower(prev_token).isin(*_COPULAS),
            }
        )
        .filter("has_context")
    )
    is_varied = (F.count("*") >= MIN_WORDS_IN_PLACE) & ~F.bool_or("tells")
    variable_positions_df = (
        tokens_df.groupBy("context")
        .agg(
            ((is_varied | F.bool_or(~is_literal)) & F.bool_or(is_literal)).alias(
                "is_open"
            )
        )
        .filter("is_open")
    )
    # Each collected list is bounded by the token count of a single pattern.
    mask_positions_df = (
        join_dimension(
            tokens_df.filter(is_literal), variable_positions_df, ["context"], "inner"
        )
        .groupBy("_id")
        .agg(F.collect_list("position").alias("open"))
    )
    masked_tokens = F.transform(
        F.split(text_col, " "),
        lambda x, position: F.when(
            F.array_contains("open", position), WILDCARD
        ).otherwise(x),
    )
    return patterns_df.join(mask_positions_df, "_id").select(
        "_id", F.array_join(masked_tokens, " ").alias("_new")
    )


def _find_common_stems(
    templates_df: DataFrame, text_col: str, weight_col: str
) -> DataFrame:
    """Return as ``_new`` the most frequent prefix or suffix template meeting ``MIN_STEM_RATIO``."""
    tokens = F.split(text_col, " ")
    bidirectional_tokens = F.posexplode(F.array(tokens, F.reverse(tokens))).alias(
        "direction", "words"
    )
    tokens_df = (
        _places(templates_df.select("_id", weight_col, bidirectional_tokens))
        .filter(F.col("word") != WILDCARD)
        .select(
            "_id",
            weight_col,
            "direction",
            F.xxhash64("direction", _token_position_hash()).alias("place"),
        )
    )
    token_counts_df = tokens_df.groupBy("place").count()
    rarest_tokens_df = (
        join_dimension(
            tokens_df.filter(F.col(weight_col) >= MIN_STEM_RATIO),
            token_counts_df,
            ["place"],
        )
        .groupBy("_id", "direction")
        .agg(F.min(F.struct("count", "place"))["place"].alias("place"))
        .join(templates_df, "_id")
        .select("place", F.struct(weight_col, text_col).alias("stem"))
    )
    stem_tokens = F.split(F.col("stem")[text_col], " ")
    stem_length = F.size(stem_tokens)
    candidate_tokens = F.slice(
        tokens, F.when(F.col("direction") == 0, 1).otherwise(-stem_length), stem_length
    )
    token_matches = F.zip_with(
        candidate_tokens, stem_tokens, lambda x, y: (x == y) | (y == WILDCARD)
    )
    return (
        salted_join(tokens_df, rarest_tokens_df, ["place"])
        .filter(F.col("stem")[weight_col] >= F.col(weight_col) * MIN_STEM_RATIO)
        .join(templates_df.select("_id", text_col), "_id")
        .filter((F.size(tokens) >= stem_length) & F.array_min(token_matches))
        .groupBy("_id")
        .agg(F.max("stem")[text_col].alias("_new"))
    )


def _with_ids(df: DataFrame) -> DataFrame:
    return checkpoint(df.withColumn("_id", F.monotonically_increasing_id()))


def _apply_rewrites(df: DataFrame, text_col: str, rewrites_df: DataFrame) -> DataFrame:
    updated_df = df.join(rewrites_df, "_id", "left").withColumn(
        text_col, F.coalesce("_new", text_col)
    )
    return updated_df.drop("_id", "_new")


def _places(df: DataFrame) -> DataFrame:
    """Explode ``words`` into ``position`` and ``word`` rows, with the array size as ``length``."""
    exploded_tokens = F.posexplode("words").alias("position", "word")
    return (
        df.withColumn("length", F.size("words"))
        .select("*", exploded_tokens)
        .drop("words")
    )


def _token_position_hash() -> Column:
    return F.xxhash64("position", "word")
