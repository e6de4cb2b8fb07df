"""Count tokens for a SentencePiece BPE model using a finite-state transducer.

BPE is finite-state because a token sequence is the encoding of its text if and only if every
adjacent pair of tokens is the encoding of its own text. The last token of a text can therefore be
derived from the last tokens of its slightly shorter prefixes, and a state only needs to store
those. Each transition emits the number of tokens that its character finalises.

Texts are split into chunks that run through the transducer in parallel, regardless of text length.
Each chunk produces a map from its possible start states to its end state and token count, and a
parallel scan composes the maps. No shuffle is needed, and token sequences are never materialised.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path
from sys import intern

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from daybook.llm.batches import map_chunks, lengths_to_offsets
from daybook.llm.spread import with_struct_fields
from daybook.llm.text import sanitize_utf8

# End-of-text sentinel outside the Unicode range. It emits pending tokens and resets the state.
_END_SYMBOL = 0x110000
_SYMBOL_BITS = 21
_START_STATE = 0

# Number of preceding characters used for the initial guess of a chunk's start state.
_LOOK_BACK = 24

_TABLE_BITS = 22
_EMPTY_SLOT = -1

# Odd 64-bit multiplier derived from the golden ratio, for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A partial token: its prefix, the previous token, and the number of tokens before it that have not
# been emitted yet. A state is a tuple of partial tokens, ordered by start position.
_Opening = tuple[str, str, int]


def count_tokens(
    documents: DataFrame, model_file: str, chunk_chars: int = 256
) -> DataFrame:
    """Add ``n_tokens``, the number of tokens sentencepiece produces for each full ``text``.

    ``model_file`` must be a BPE model with byte fallback. BOS and EOS tokens are not counted, and
    their string forms are treated as plain text. Null and empty texts have zero tokens. Rows are
    counted independently, so duplicates get the same count. ``chunk_chars`` does not affect counts.
    """
    spark = documents.sparkSession
    model = spark.sparkContext.broadcast(Path(model_file).read_bytes())
    _validate_bpe_model(model.value)

    def count_batch(texts: pa.Array) -> pa.Array:
        processor, transducer = load_model(model.value)
        normalized = [processor.normalize(text) for text in texts.to_pylist()]
        return pa.array(transducer.count(normalized, chunk_chars))

    token_count = map_chunks(spark, sanitize_utf8("text"), count_batch, "bigint")
    return with_struct_fields(documents, F.struct(token_count), ["n_tokens"])


@lru_cache(maxsize=1)
def load_model(model: bytes) -> tuple[SentencePieceProcessor, TokenCountTransducer]:
    """Load a model's processor and transducer, cached per process for reuse across tasks."""
    processor = SentencePieceProcessor(model_proto=model)
    reserved = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    scores = {
        processor.id_to_piece(piece_id): processor.get_score(piece_id)
        for piece_id in range(len(processor))
        if not any(is_reserved(piece_id) for is_reserved in reserved)
    }
    return processor, TokenCountTransducer(scores)


@lru_cache(maxsize=1)
def _validate_bpe_model(model: bytes) -> None:
    """Check counts on vocabulary samples, since sentencepiece does not expose the model type."""
    processor, transducer = load_model(model)
    pieces = list(transducer.scores)
    samples = ["\U0010ffff", *("".join(pieces[offset::4001]) for offset in range(64))]
    counts = transducer.count(
        [processor.normalize(text) for text in samples], _LOOK_BACK
    )
    if counts.tolist() != [len(processor.encode(text)) for text in samples]:
        raise ValueError("not a BPE model with byte fallback")


class TokenCountTransducer:
    """A deterministic transducer that counts the BPE tokens of normalised texts.

    ``scores`` maps each piece to its merge priority; unknown characters use one token per byte.
    Real text reaches only a small fraction of all states, so transitions are compiled lazily, as in
    a regex engine's lazy DFA. The compiled states are reset once they exceed ``max_states``.
    """

    def __init__(self, scores: dict[str, float], max_states: int = 400_000) -> None:
        self.scores = scores
        self._max_states = max_states
        self._stems = {
            piece[:size] for piece in scores for size in range(1, len(piece))
        }
        self._may_follow = lru_cache(maxsize=1 << 17)(self._encodes_as)
        self._keys = np.empty(1 << _TABLE_BITS, np.int64)
        self._moves = np.empty(1 << _TABLE_BITS, np.int64)
        self._forget()

    def count(self, texts: Sequence[str], chunk_chars: int) -> np.ndarray:
        """Return the number of tokens in each text."""
        if len(self._states) > self._max_states:
            self._forget()
        chunk_offsets = lengths_to_offsets(
            np.array([len(text) // chunk_chars + 1 for text in texts])
        )
        symbols = np.full(chunk_offsets[-1] * chunk_chars, _END_SYMBOL, np.int32)
        for text, start in zip(texts, chunk_offsets * chunk_chars):
            symbols[start : start + len(text)] = np.frombuffer(
                text.encode("utf-32-le"), "<i4"
            )
        starts, ends, counts = self._state_maps(
            symbols.reshape(-1, chunk_chars).T.copy()
        )

        # Pointer jumping: each step composes a map with its successor, doubling its span.
        sentinel = len(starts)
        successors = np.r_[np.searchsorted(starts, ends), sentinel]
        counts = np.r_[counts, 0]
        while (successors < sentinel).any():
            successors, counts = successors[successors], counts + counts[successors]
        return -np.diff(
            counts[np.searchsorted(starts, chunk_offsets << 32 | _START_STATE)]
        )

    def _state_maps(
        self, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starts, ends and counts for the chunks (one per column), sorted by start.

        Starts and ends are packed as ``chunk << 32 | state``. The maps grow until every end is also
        a start, so a wrong guess affects speed but not correctness. In a long repeating pattern
        every guess may be wrong, so missing states are tried on a growing number of later chunks.
        """
        n_chunks = chunks.shape[1]
        guesses, _ = self._run(
            np.full(n_chunks - 1, _START_STATE), chunks[-_LOOK_BACK:, :-1]
        )
        starts = np.arange(n_chunks) << 32 | np.r_[_START_STATE, guesses]
        ends, counts = self._run_from(starts, chunks)
        lookahead = 1
        while len(missing := np.setdiff1d(ends[ends >> 32 < n_chunks], starts)):
            lookahead = min(lookahead, max(1, n_chunks // len(missing)))
            new_starts = np.setdiff1d(
                missing[:, None] + (np.arange(lookahead) << 32), starts
            )
            new_starts = new_starts[new_starts >> 32 < n_chunks]
            new_ends, new_counts = self._run_from(
                new_starts, chunks[:, new_starts >> 32]
            )
            starts = np.r_[starts, new_starts]
            ends = np.r_[ends, new_ends]
            counts = np.r_[counts, new_counts]
            lookahead = 2 * lookahead
        order = np.argsort(starts)
        return starts[order], ends[order], counts[order]

    def _run_from(
        self, starts: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        states, counts = self._run(starts & 0xFFFFFFFF, chunks)
        return ((starts >> 32) + 1) << 32 | states, counts

    def _run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each chunk from its start state and return the end states and token counts."""
        counts = np.zeros(len(states), np.int64)
        for symbols in chunks:
            keys = states << _SYMBOL_BITS | symbols
            slots = self._slots(keys)
            transitions = self._moves[slots]
            misses = np.flatnonzero(self._keys[slots] != keys)
            if len(misses):
                unique_keys, inverse = np.unique(keys[misses], return_inverse=True)
                transitions[misses] = self._compile(unique_keys)[inverse]
            states = transitions >> 16
            counts += transitions & 0xFFFF
        return states, counts

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by linear probing, or the empty slot where it would be inserted."""
        slots = (
            keys.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(64 - _TABLE_BITS)
        ).view(np.int64)
        unresolved = np.flatnonzero(self._keys[slots] != keys)
        while len(
            unresolved := unresolved[self._keys[slots[unresolved]] != _EMPTY_SLOT]
        ):
            slots[unresolved] = (slots[unresolved] + 1) % len(self._keys)
            unresolved = unresolved[self._keys[slots[unresolved]] != keys[unresolved]]
        return slots

    def _compile(self, keys: np.ndarray) -> np.ndarray:
        """Compute and cache the transitions for ``keys``, packed as ``state << 16 | emitted``."""
        compiled = np.array(
            [self._move(*divmod(key, 1 << _SYMBOL_BITS)) for key in keys.tolist()]
        )
        capacity = len(self._keys) // 2
        if self._filed + len(keys) > capacity:
            self._keys[:], self._filed = _EMPTY_SLOT, 0
        keys, transitions = keys[:capacity], compiled[:capacity]
        self._filed += len(keys)
        while len(keys):
            slots = self._slots(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._moves[slots[inserted]] = transitions[inserted]
            keys, transitions = keys[~inserted], transitions[~inserted]
        return compiled

    def _move(self, state: int, symbol: int) -> int:
        partials = self._states[state]
        if symbol == _END_SYMBOL:
            return _START_STATE << 16 | partials[-1][2]
        char = chr(symbol)
        extended = [
            (intern(prefix + char), previous, count)
            for prefix, previous, count in partials
        ]

        # Exactly one token ending here can follow its previous token. The longest is the fallback
        # if no other can, so the state need not store the longest partial's previous token.
        longest, *shorter = (p for p in extended if p[0] == char or p[0] in self.scores)
        token, _, count = next(
            (p for p in shorter if self._may_follow(p[1], p[0])), longest
        )
        count += 1 if token in self.scores else len(token.encode())

        next_partials = [
            *(p for p in extended if p[0] in self._stems),
            ("", token, count),
        ]
        emitted = min(count for _, _, count in next_partials)
        next_state = tuple(
            (prefix, previous if i else "", count - emitted)
            for i, (prefix, previous, count) in enumerate(next_partials)
        )
        if next_state not in self._numbers:
            next_state = tuple(self._openings.setdefault(p, p) for p in next_state)
            self._numbers[next_state] = len(self._states)
            self._states.append(next_state)
        return self._numbers[next_state] << 16 | emitted

    def _encodes_as(self, first: str, second: str) -> bool:
        """Return whether BPE merging (highest score, then leftmost) reproduces the token pair."""
        get_score, no_merge = self.scores.get, -math.inf
        parts = list(first + second)
        merge_scores = [
            get_score(left + right, no_merge) for left, right in zip(parts, parts[1:])
        ]
        while merge_scores and (best_score := max(merge_scores)) > no_merge:
            index = merge_scores.index(best_score)
            parts[index] += parts.pop(index + 1)
            del merge_scores[index]
            for i in range(max(index - 1, 0), min(index + 1, len(merge_scores))):
                merge_scores[i] = get_score(parts[i] + parts[i + 1], no_merge)
        return parts == [first, second]

    def _forget(self) -> None:
        self._states: list[tuple[_Opening, ...]] = [(("", "", 0),)]
        self._numbers = {self._states[_START_STATE]: _START_STATE}
        self._openings: dict[_Opening, _Opening] = {}
        self._keys[:], self._filed = _EMPTY_SLOT, 0
