"""Byte-pair encoding (BPE) and decoding, vectorized with NumPy.

Each task deduplicates the words in a chunk of texts and flattens their symbols into one array. Each
round looks up the rank of adjacent pairs by binary search over the sorted pair keys, and merges
the lowest-ranked pair of every word at once. No shuffle is needed.

Token ids are stored in the format trainers read: little-endian uint32, packed in a binary value.
"""

from __future__ import annotations

import json
from collections import defaultdict
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from daybook.llm.batches import (
    build_binary_array,
    get_bytes_and_offsets,
    map_chunks,
    lengths_to_offsets,
    concat_ranges,
)
from daybook.llm.spread import with_struct_fields
from daybook.llm.text import sanitize_utf8

TOKEN_ID_DTYPE = np.dtype("<u4")

_NO_MERGE = np.iinfo(np.int32).max

# Ids and decoded text are several times the input size, and both the worker and the JVM hold them.
_CHUNK_BYTES = 1 << 20

# Supported tokenizers lowercase the text, drop whitespace and use an end-of-word suffix.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Words of printable Latin characters, which all Unicode versions normalize, lowercase and classify
# identically. Other words can vary by version, so they fall back to the tokenizers library.
_LATIN_WORD_PATTERN = r"^[\x21-\x7E\xA1-\x{24F}]*$"

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def encode(
    documents: DataFrame, tokenizer_file: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize ``text`` as the tokenizers library does, adding ``token_ids`` and ``n_tokens``.

    No tokens are inserted, truncated or padded; special token strings in the text encode to their
    ids. Null or blank text has no tokens. Rows are independent, so duplicates get the same result.
    ``with_decoded`` also adds ``decoded_text`` (see :func:`decode`) in the same pass.
    """
    definition = _broadcast_tokenizer(documents, tokenizer_file)
    fields = {
        "token_ids": "binary",
        **({"decoded_text": "string"} if with_decoded else {}),
    }

    def encode_chunk(texts: pa.Array) -> pa.Array:
        codec = load_codec(definition.value)
        ids = codec.encode(texts)
        columns = [ids, codec.decode(ids)] if with_decoded else [ids]
        return pa.StructArray.from_arrays(columns, list(fields))

    result_type = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    texts = sanitize_utf8("text")
    encoded = map_chunks(
        documents.sparkSession, texts, encode_chunk, result_type, _CHUNK_BYTES
    )
    n_tokens = F.octet_length("token_ids") / TOKEN_ID_DTYPE.itemsize
    return with_struct_fields(documents, encoded, fields).withColumn(
        "n_tokens", n_tokens.cast("bigint")
    )


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``decoded_text``: the tokens in ``token_ids``, including special ones, joined by spaces.

    This matches the tokenizers library when no decoder is configured. Null ``token_ids`` decode to
    an empty string, and out-of-vocabulary ids are skipped.
    """
    definition = _broadcast_tokenizer(encoded, tokenizer_file)
    text = map_chunks(
        encoded.sparkSession,
        F.coalesce("token_ids", F.lit(b"")),
        lambda ids: load_codec(definition.value).decode(ids),
        "string",
    )
    return encoded.withColumn("decoded_text", text)


def _broadcast_tokenizer(df: DataFrame, tokenizer_file: str) -> Broadcast:
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    load_codec(definition)
    return df.sparkSession.sparkContext.broadcast(definition)


@lru_cache(maxsize=2)
def load_codec(definition: str) -> BpeTokenizer:
    """Build a tokenizer from its JSON definition, cached per process."""
    return BpeTokenizer(json.loads(definition))


class MergeTable:
    """BPE merge rules in rank order. A token must be produced before any merge uses it."""

    def __init__(self, merges: np.ndarray) -> None:
        left, right, self._results = merges.T
        token_ranks = np.full(merges.max() + 1, -1)
        np.maximum.at(token_ranks, self._results, np.arange(len(merges)))
        if (
            np.maximum(token_ranks[left], token_ranks[right]) >= np.arange(len(merges))
        ).any():
            raise ValueError("a merge uses a token that a later merge makes")
        keys = self._pair_keys(left, right)
        self._ranks = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._ranks]
        token_lengths = defaultdict(lambda: 1)
        for first, second, merged in merges.tolist():
            token_lengths[merged] = token_lengths[first] + token_lengths[second]
        self._reach = max(token_lengths.values()) + 1

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges to non-empty words; return the tokens and the token count per word."""
        # Store each token at the position of its first symbol, so finished words can be dropped.
        word_starts = lengths_to_offsets(lengths)[:-1]
        tokens = np.full(len(symbols), -1, np.int32)
        positions = np.arange(len(symbols), dtype=np.int32)
        ranks = self._rank(symbols, positions)
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            target_ranks = np.repeat(min_ranks, lengths)
            active = target_ranks != _NO_MERGE
            finished = np.flatnonzero(~active)
            tokens[positions[finished]] = symbols[finished]

            if lengths.max() > 3 * self._reach:
                target_ranks = np.maximum(target_ranks, self._lowest_nearby(ranks))
            pairs = np.flatnonzero((ranks == target_ranks) & (ranks != _NO_MERGE))
            pairs = self._without_overlaps(pairs, ranks)
            symbols[pairs] = self._results[ranks[pairs]]
            active[pairs + 1] = False
            ranks[pairs] = ranks[pairs - 1] = -1
            lengths = np.add.reduceat(active, offsets[:-1], dtype=np.int64)[
                min_ranks != _NO_MERGE
            ]
            remaining = np.flatnonzero(active)
            symbols = symbols[remaining]
            positions = positions[remaining]
            ranks = ranks[remaining]
            changed = np.flatnonzero(ranks < 0)
            ranks[changed] = self._rank(symbols, changed)
        has_token = tokens >= 0
        return tokens[has_token], np.add.reduceat(
            has_token, word_starts, dtype=np.int64
        )

    def _rank(self, symbols: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        keys = self._pair_keys(symbols[pairs], symbols.take(pairs + 1, mode="clip"))
        encoded_keys = pa.array(keys).dictionary_encode()
        keys = encoded_keys.dictionary.to_numpy()
        indices = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        ranks = np.where(self._keys[indices] == keys, self._ranks[indices], _NO_MERGE)
        return ranks[encoded_keys.indices.to_numpy()]

    @staticmethod
    def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def _lowest_nearby(self, ranks: np.ndarray) -> np.ndarray:
        """Return a lower bound on the ranks within the maximum token length of each position.

        No earlier merge can affect a pair with that rank, so it can merge ahead of the rest of its
        word. A very long word then takes no more rounds than one of a few hundred symbols.
        """
        block_minima = np.minimum.reduceat(ranks, np.arange(0, len(ranks), self._reach))
        windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(block_minima, 1, "edge"), 3
        )
        return np.repeat(windows.min(axis=1), self._reach)[: len(ranks)]

    @staticmethod
    def _without_overlaps(pairs: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Keep every other pair in a repeated-symbol run, from the first, if that one can merge."""
        run_start = np.maximum.accumulate(
            np.where(np.diff(pairs, prepend=-2) > 1, pairs, 0)
        )
        return pairs[
            ((pairs - run_start) & 1 == 0) & (ranks[run_start - 1] != ranks[run_start])
        ]


class BpeTokenizer:
    """A byte-level BPE tokenizer with end-of-word suffixes that operates on Arrow arrays."""

    def __init__(self, definition: dict) -> None:
        self._piece = regex.compile(f"{self._split_pattern(definition)}| ")
        model = definition["model"]
        vocab = model["vocab"]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges])
        )

        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        self._byte_of = {
            0x100 + index: byte for index, byte in enumerate(non_printable)
        }
        byte_to_char = {byte: chr(code) for code, byte in self._byte_of.items()}
        self._inner_ids, self._final_ids = (
            np.array(
                [
                    vocab[byte_to_char.get(byte, chr(byte)) + suffix]
                    for byte in range(256)
                ],
                np.int32,
            )
            for suffix in ("", model["end_of_word_suffix"])
        )

        special_tokens = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        special_patterns = map(
            regex.escape, sorted(special_tokens, key=len, reverse=True)
        )
        self._special = regex.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        self._special_ids = np.array(list(special_tokens.values()), np.int32)
        # The byte 0xFF never occurs in UTF-8, so it can mark a piece as a special token.
        self._special_pieces = {
            content: b"\xff" + content.encode() for content in special_tokens
        }
        id_to_token = {
            token_id: token for token, token_id in {**vocab, **special_tokens}.items()
        }
        self._names = pa.array(
            [id_to_token[token_id] for token_id in range(len(id_to_token))]
        )
        empty_vocab_config = {
            "model": {**model, "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._text_rules = Tokenizer.from_str(
            json.dumps(definition | empty_vocab_config)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        words_by_text = pc.ascii_split_whitespace(texts)
        words = words_by_text.flatten().dictionary_encode()
        pieces, pieces_per_word = self._pre_tokenize(words.dictionary)
        pieces = pieces.dictionary_encode()
        tokens, starts, counts = self._tokenize(pieces.dictionary)
        for codes, group_sizes in (
            (pieces.indices.to_numpy(), pieces_per_word),
            (words.indices.to_numpy(), pc.list_value_length(words_by_text).to_numpy()),
        ):
            counts = counts[codes]
            tokens = tokens[concat_ranges(starts[codes], counts)]
            offsets = lengths_to_offsets(counts)[lengths_to_offsets(group_sizes)]
            starts, counts = offsets[:-1], np.diff(offsets)
        return build_binary_array(tokens.astype(TOKEN_ID_DTYPE), offsets)

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each value of packed token ids to text."""
        data, offsets = get_bytes_and_offsets(packed_ids)
        ids = data.view(TOKEN_ID_DTYPE)
        offsets = offsets // TOKEN_ID_DTYPE.itemsize
        in_vocab = ids < len(self._names)
        if not in_vocab.all():
            ids = ids[in_vocab]
            offsets = lengths_to_offsets(in_vocab)[offsets]
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._names.take(ids)), " "
        )

    def _pre_tokenize(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split words into pieces merges cannot cross; return them in order with per-word counts."""
        is_latin = pc.match_substring_regex(words, _LATIN_WORD_PATTERN)
        for special_token in self._special_pieces:
            is_latin = pc.and_not(is_latin, pc.match_substring(words, special_token))
        latin_words = pc.if_else(is_latin, words, "").to_numpy(zero_copy_only=False)
        matches = pa.array(
            self._piece.findall(" ".join(latin_words).lower()), pa.string()
        )
        is_space = pc.equal(matches, " ").to_numpy(zero_copy_only=False)

        fallback_indices = np.flatnonzero(~is_latin.to_numpy(zero_copy_only=False))
        fallback_pieces = [
            self._cut_by_text_rules(word)
            for word in words.take(fallback_indices).to_pylist()
        ]
        pieces = pa.concat_arrays(
            [
                matches.filter(~is_space).cast(pa.binary()),
                pa.array(
                    [piece for word_pieces in fallback_pieces for piece in word_pieces],
                    pa.binary(),
                ),
            ]
        )
        n_pieces = np.fromiter(map(len, fallback_pieces), np.int64)
        word_ids = np.r_[
            np.cumsum(is_space)[~is_space], np.repeat(fallback_indices, n_pieces)
        ]
        return pieces.take(np.argsort(word_ids, kind="stable")), np.bincount(
            word_ids, minlength=len(words)
        )

    def _cut_by_text_rules(self, word: str) -> list[bytes]:
        pieces = []
        for part in self._special.split(word):
            if part in self._special_pieces:
                pieces.append(self._special_pieces[part])
                continue
            normalized = self._text_rules.normalizer.normalize_str(part)
            for piece, _ in self._text_rules.pre_tokenizer.pre_tokenize_str(normalized):
                pieces.append(piece.translate(self._byte_of).encode("latin-1"))
        return pieces

    def _tokenize(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids, along with each piece's start offset and token count."""
        data, offsets = get_bytes_and_offsets(pieces)
        symbols = self._inner_ids[data]
        symbols[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        tokens, counts = self._merges.apply(symbols, np.diff(offsets))
        starts = lengths_to_offsets(counts)[:-1]
        special_pieces = pa.array(self._special_pieces.values(), pa.binary())
        special_indices = pc.index_in(pieces, special_pieces).fill_null(-1).to_numpy()
        is_special = special_indices >= 0
        tokens[starts[is_special]] = self._special_ids[special_indices[is_special]]
        counts[is_special] = 1
        return tokens, starts, counts

    @staticmethod
    def _split_pattern(definition: dict) -> str:
        """Return the pre-tokenizer regex, or raise ``ValueError`` for an unsupported tokenizer."""
        options = ("single_word", "lstrip", "rstrip", "normalized")
        special_tokens_supported = not any(
            regex.search(r"\s", token["content"])
            or any(token[option] for option in options)
            for token in definition["added_tokens"]
        )
        match definition:
            case {
                "normalizer": {"normalizers": normalizers},
                "pre_tokenizer": {
                    "pretokenizers": [
                        {
                            "pattern": {"Regex": pattern},
                            "behavior": "Removed",
                            "invert": True,
                        },
                        {
                            "type": "ByteLevel",
                            "add_prefix_space": False,
                            "use_regex": False,
                        },
                    ]
                },
                "model": {
                    "type": "BPE",
                    "dropout": None,
                    "continuing_subword_prefix": None | "",
                    "end_of_word_suffix": str(),
                    "ignore_merges": False,
                },
                "decoder": None,
            } if (
                normalizers == _NORMALIZERS and special_tokens_supported
            ):
                if " " not in "".join(regex.findall(pattern, " a 1 . ")):
                    return pattern
        raise ValueError(
            "not a lower-casing byte-level BPE with word ends that drops white space"
        )
