"""Chat formatting: render turns of typed content parts as templated text with a loss mask.

A turn is rendered as ``<|im_start|>role<|im_sep|>content<|im_end|>``. Text parts are escaped but
otherwise unchanged. Each image, audio or document part becomes a single placeholder, which the
trainer expands to the recorded number of tokens. Implemented entirely with the DataFrame API.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.numbers import floor_divide
from daybook.llm.spread import join_counts
from daybook.llm.text import null_to_empty
from daybook.operators.numbering import number_rows
from daybook.session import checkpoint

TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>"

# Schema of a content part. The part's type determines which of the other fields apply.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

_SEGMENT_KEY = ("conv_id", "segment")
# Including ``whole`` in the key lets filters on it be pushed down before the text is shuffled.
_OUTPUT_KEY = (*_SEGMENT_KEY, "overflow", "whole")
_TURN_ORDER = ("turn", "no_role", "role", "parts")


def content_part(part_type: str, **fields: Column) -> Column:
    """Build a content part struct of the given type. Omitted fields are null."""
    values = {"type": part_type, **fields}
    return F.struct(
        *(
            F.lit(values.get(name)).cast(data_type).alias(name)
            for name, data_type in PART_FIELDS.items()
        )
    )


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Add a ``parts`` column containing each turn's ``text`` as a single text part."""
    return turns.withColumn("parts", F.array(content_part("text", text=F.col("text"))))


def escape(text: Column) -> Column:
    r"""Insert a backslash into every ``<|`` so the text cannot contain a control token.

    Also escapes ``<\``, to keep the escaping reversible, and a trailing ``<``, which could form a
    control token together with the next part.
    """
    return F.regexp_replace(null_to_empty(text), r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.replace(text, F.lit("<\\"), F.lit("<"))


class PartVisitor(ABC):
    """Builds a column expression that dispatches on a content part's type."""

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type, treating null or unknown types as text."""
        return (
            F.when(part.type == "image", self.visit_image(part))
            .when(part.type == "audio", self.visit_audio(part))
            .when(part.type == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    @abstractmethod
    def visit_text(self, part: Column) -> Column:
        """Handle a text part, which has ``text``."""

    @abstractmethod
    def visit_image(self, part: Column) -> Column:
        """Handle an image part, which has ``uri``, ``width`` and ``height``."""

    @abstractmethod
    def visit_audio(self, part: Column) -> Column:
        """Handle an audio part, which has ``uri`` and ``seconds``."""

    @abstractmethod
    def visit_document(self, part: Column) -> Column:
        """Handle a document part, which has ``uri`` and ``pages``."""


@dataclass(frozen=True)
class PartFlattener(PartVisitor):
    """Converts a part to its ``content`` and, for an attachment, its expanded size in ``tokens``.

    A size that is null, non-positive or too large for an int counts as one patch, token or page.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit_text(self, part: Column) -> Column:
        return self._flat(escape(part.text), F.lit(None))

    def visit_image(self, part: Column) -> Column:
        n_cols, n_rows = (
            self._units(size / self.patch_pixels) for size in (part.width, part.height)
        )
        return self._flat(F.lit("<|image|>"), n_cols * n_rows)

    def visit_audio(self, part: Column) -> Column:
        return self._flat(
            F.lit("<|audio|>"), self._units(part.seconds * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        return self._flat(
            F.lit("<|document|>"), self._units(part.pages) * self.tokens_per_page
        )

    @staticmethod
    def _units(size: Column) -> Column:
        return F.when((size > 0) & (size < 2**31), F.ceil(size)).otherwise(1)

    @staticmethod
    def _flat(content: Column, tokens: Column) -> Column:
        return F.struct(content.alias("content"), tokens.cast("bigint").alias("tokens"))


def format_conversations(
    turns: DataFrame,
    flattener: PartVisitor = PartFlattener(),
    trained_role: str = "assistant",
    segment_turns: int = 256,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts``; other columns are ignored.

    Returns one row per ``conv_id`` and ``segment`` of ``segment_turns`` turn numbers, so very long
    conversations are distributed across tasks. A segment that is oversized because of duplicate or
    null turn numbers is split further by ``overflow``, which is otherwise 0. Concatenating rows in
    ``segment`` and ``overflow`` order gives the conversation's full text.

    - ``whole``: whether this is the conversation's only row
    - ``n_turns`` and ``formatted``
    - ``loss_spans``: ``start`` and ``length`` of each text part from ``trained_role``
    - ``attachments``: ``start``, ``type``, ``uri`` and ``tokens`` of each placeholder, in order
    - ``attachment_tokens``: total tokens across the attachments

    Positions are zero-based code point offsets into ``formatted``. Null roles, texts and part lists
    are treated as empty. Rows with a null ``conv_id`` form one conversation. A null ``turn`` sorts
    last. Rows with the same ``turn``, including duplicates, are all kept, ordered by role and then
    by parts.
    """
    segment_window = Window.partitionBy(*_OUTPUT_KEY)
    turn_window = segment_window.orderBy(*_TURN_ORDER)
    parts = (
        _assign_segments(turns, segment_turns)
        .withColumns(
            {
                "number": F.row_number().over(turn_window),
                "n_parts": F.array_size("parts"),
            }
        )
        .select("*", F.posexplode_outer("parts").alias("index", "part"))
    )

    no_parts = F.isnull("index")
    turn_header = F.concat(F.lit(TURN_START), escape(F.col("role")), F.lit(ROLE_END))
    flattened = parts.withColumns(
        {
            "head": null_to_empty(
                F.when(no_parts | (F.col("index") == 0), turn_header)
            ),
            "flat": flattener.visit(F.col("part")),
            "tail": null_to_empty(
                F.when(no_parts | (F.col("index") == F.col("n_parts") - 1), TURN_END)
            ),
        }
    ).withColumn("piece", F.concat("head", "flat.content", "tail"))
    preceding_window = segment_window.orderBy("number", "index").rowsBetween(
        Window.unboundedPreceding, -1
    )
    start = F.zeroifnull(F.sum(F.length("piece")).over(preceding_window)) + F.length(
        "head"
    )

    def collect_sorted(condition: Column, *fields: Column | str) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.struct(*fields))))

    is_text = F.isnull("flat.tokens")
    in_loss_mask = is_text & (F.col("role") == trained_role)
    pieces = collect_sorted(F.lit(True), "number", "index", "piece").piece
    return (
        flattened.withColumn("start", start.cast("int"))
        .groupBy(*_OUTPUT_KEY)
        .agg(
            F.max("number").cast("bigint").alias("n_turns"),
            F.array_join(pieces, "").alias("formatted"),
            collect_sorted(
                in_loss_mask, "start", F.length("flat.content").alias("length")
            ).alias("loss_spans"),
            collect_sorted(
                ~is_text, "start", "part.type", "part.uri", "flat.tokens"
            ).alias("attachments"),
            F.zeroifnull(F.sum("flat.tokens")).alias("attachment_tokens"),
        )
    )


def _assign_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    segment = F.coalesce(floor_divide(F.col("turn"), segment_turns), F.lit(2**63 - 1))
    segmented = turns.select("conv_id", "turn", "role", "parts").withColumns(
        {
            "segment": segment,
            "no_role": F.isnull("role"),
            "overflow": F.lit(0).cast("bigint"),
        }
    )
    sizes = segmented.groupBy(*_SEGMENT_KEY).count()
    is_oversized = F.col("count") > segment_turns
    split_conversations = checkpoint(
        sizes.groupBy("conv_id")
        .agg(F.count("*").alias("segments"), F.bool_or(is_oversized).alias("crowded"))
        .filter((F.col("segments") > 1) | F.col("crowded"))
        .drop("segments")
    )
    salt = F.struct("turn", "parts")
    segmented = join_counts(
        segmented, split_conversations, {"conv_id": F.col("conv_id")}, salt
    )
    segmented = segmented.withColumn("whole", F.isnull("crowded")).drop("crowded")
    if split_conversations.filter("crowded").isEmpty():
        return segmented
    oversized = checkpoint(sizes.filter(is_oversized))
    joined = join_counts(
        segmented, oversized, {name: F.col(name) for name in _SEGMENT_KEY}, salt
    )
    # Break ties by source partition id so even identical rows can be sorted across several tasks.
    skewed = joined.filter(F.isnotnull("count")).withColumn(
        "origin", F.spark_partition_id()
    )
    ranked = number_rows(
        skewed, [*_SEGMENT_KEY, *_TURN_ORDER, "origin"], "rank", after=-1
    )
    with_overflow = ranked.withColumn(
        "overflow", floor_divide(F.col("rank"), segment_turns)
    )
    return joined.filter(F.isnull("count")).unionByName(
        with_overflow.select(joined.columns)
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into each turn's ``role`` and ``text``, keeping placeholders."""

    def parse_turn(turn: Column) -> Column:
        fields = F.split(
            F.substr(turn, F.lit(len(TURN_START) + 1)), re.escape(ROLE_END)
        )
        return F.struct(
            unescape(fields[0]).alias("role"), unescape(fields[1]).alias("text")
        )

    turns = F.filter(F.split(formatted, re.escape(TURN_END)), lambda turn: turn != "")
    return F.transform(turns, parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""
    spans = F.transform(
        loss_spans,
        lambda span: unescape(F.substr(formatted, span.start + 1, span.length)),
    )
    return F.array_join(spans, "")
