"""Byte-level byte-pair encoding (BPE) that applies a vocabulary's merges across a corpus instead of word by word.

Each task processes one shard at a time and concatenates its distinct words into a linked list of bytes. An inverted
index maps each token pair to its positions. Merges are applied in rank order, each at all of its positions at once,
and only the adjacent pairs are reindexed. Shards are independent, so no shuffle is needed.
"""

import base64
import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitmart.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_string_buffers,
    concat_ranges,
    row_sums,
    find_runs,
)
from visitmart.llm.batches import Columns, with_computed_columns

# The GPT-2 pre-tokenization pattern, required by the public rank files of that model family.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SHARD_BYTES = 4 << 20

# Letters and numbers added after Unicode 16. tiktoken does not recognise them and splits them as symbols.
_AFTER_UNICODE_16 = (
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1"
    "\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f"
)
# Sentinel that separates words and replaces the right token of a merged pair.
_GAP = -1


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: the bytes of each token and a merge table sorted by token pair."""

    tokens: pa.Array
    byte_ids: np.ndarray
    halves: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    pattern: str

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a local file with one base64-encoded token and its rank per line. Executors do not need the file."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Recover the merges. Every byte must be a token, and every other token a merge of two lower-ranked tokens."""
        tokens = [None] * (max(ranks.values()) + 1)
        merges = np.full((len(tokens), 2), len(tokens), np.int32)
        for token, rank in ranks.items():
            tokens[rank] = token
            if len(token) > 1:
                merges[rank] = _find_merge_pair(token, ranks)
        pairs = _pack_pairs(*merges.T)
        order = np.argsort(pairs).astype(np.min_scalar_type(len(tokens)))
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        return cls(
            pa.array(tokens, pa.binary()),
            byte_ids,
            merges,
            pairs[order],
            order,
            pattern,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        word_arrays = [
            pa.array(matches, pa.string())
            for matches in _pretokenize(texts, self.pattern)
        ]
        words = pa.concat_arrays(word_arrays).dictionary_encode()
        ids, tokens_per_word = _MergeState(self, words.dictionary).run()
        tokens_per_text = row_sums(
            tokens_per_word[words.indices.to_numpy()],
            np.array([len(array) for array in word_arrays]),
        )
        return (
            to_list_array(ids, tokens_per_word)
            .take(words.indices)
            .flatten()
            .to_numpy(),
            tokens_per_text,
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if it contains an invalid id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.tokens))
        )
        tokens = self.tokens.take(pc.if_else(in_range, flat_ids, None))
        return pc.binary_join(
            to_list_array(tokens, ids.value_lengths().fill_null(0).to_numpy()), b""
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    verify: bool = False,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add ``token_ids`` for each text, without special tokens. If ``verify`` is set, also add ``decodes_to_text``.

    Null or empty texts produce no ids, and long texts are never truncated. A row's ids depend only on its text, so
    duplicate rows get the same ids and nulls in other columns have no effect. Empty input gives empty output. Existing
    columns with the same names are replaced.
    """

    def encode_batch(texts: pa.Array) -> Columns:
        ids = to_list_array(*vocabulary.encode(texts))
        return (
            [ids, pc.equal(vocabulary.decode(ids), texts.cast(pa.binary()))]
            if verify
            else [ids]
        )

    schema = (
        "token_ids array<int>, decodes_to_text boolean"
        if verify
        else "token_ids array<int>"
    )
    return with_computed_columns(docs, encode_batch, schema, shard_bytes)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the bytes of ``token_ids``: empty for a null list, null if any id is null or unknown."""
    return with_computed_columns(
        encoded,
        lambda ids: [vocabulary.decode(ids)],
        "decoded binary",
        source=F.col("token_ids"),
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Encode and decode in one pass, handling edge cases the same way as ``encode``.

    Adds ``n_tokens``, ``packed_ids`` (little-endian 32-bit integers) and ``decoded`` (the bytes decoded from the ids).
    """

    def round_trip_batch(texts: pa.Array) -> Columns:
        ids, counts = vocabulary.encode(texts)
        packed_ids = to_binary_array(ids.astype("<u4").view(np.uint8), 4 * counts)
        return [counts, packed_ids, vocabulary.decode(to_list_array(ids, counts))]

    return with_computed_columns(
        docs,
        round_trip_batch,
        "n_tokens long, packed_ids binary, decoded binary",
        shard_bytes,
    )


class _MergeState:
    """The tokens of distinct words as a doubly linked list, with a position index of all mergeable pairs."""

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, bounds = get_string_buffers(words)
        self.vocabulary = vocabulary
        self.tokens = np.insert(vocabulary.byte_ids[data], bounds, _GAP)
        self.word_bounds = bounds + np.arange(len(bounds))
        positions = np.arange(len(self.tokens), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        # Each pair is keyed by the rank of the token it merges into.
        self.positions: dict[int, list[np.ndarray]] = {}
        self.due: list[int] = []
        for chunk in np.array_split(positions[:-1], 1 + len(positions) // (1 << 18)):
            self._index(chunk)

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges and return the concatenated token ids and the token count per word."""
        while self.due:
            self._merge(heapq.heappop(self.due))
        token_positions = np.flatnonzero(self.tokens != _GAP)
        return self.tokens[token_positions], np.diff(
            np.searchsorted(token_positions, self.word_bounds)
        )

    def _index(self, starts: np.ndarray) -> None:
        pairs = _pack_pairs(self.tokens[starts], self.tokens[self.after[starts]])
        pair_indices = self.vocabulary.pairs.searchsorted(pairs)
        is_mergeable = self.vocabulary.pairs[pair_indices] == pairs
        ranks = self.vocabulary.pair_ranks[pair_indices[is_mergeable]]
        order = ranks.argsort(kind="stable")
        starts = starts[is_mergeable][order]
        ranks = ranks[order]
        run_starts, counts = find_runs(ranks)
        for rank, run_start, count in zip(
            ranks[run_starts].tolist(), run_starts.tolist(), counts.tolist()
        ):
            if rank not in self.positions:
                heapq.heappush(self.due, rank)
            self.positions.setdefault(rank, []).append(
                starts[run_start : run_start + count]
            )

    def _merge(self, rank: int) -> None:
        left_token, right_token = self.vocabulary.halves[rank]
        left = np.concatenate(self.positions.pop(rank))
        left = left[
            (self.tokens[left] == left_token)
            & (self.tokens[self.after[left]] == right_token)
        ]
        if not len(left):
            return
        if left_token == right_token:
            left = self._every_other(np.unique(left))
        right = self.after[left]
        self.tokens[left], self.tokens[right] = rank, _GAP
        self.after[left] = self.after[right]
        self.before[self.after[left]] = left
        self._index(np.concatenate([self.before[left], left]))

    def _every_other(self, left: np.ndarray) -> np.ndarray:
        """Select non-overlapping pairs, from left to right, in each run of a repeated token."""
        run_ids = np.cumsum(self.before[left] != np.roll(left, 1))
        return left[concat_ranges(0, find_runs(run_ids)[1]) % 2 == 0]


def _pretokenize(texts: pa.Array, pattern: str) -> Iterator[list[str]]:
    """Yield the matches of ``pattern`` in each text, using Unicode 16 character classes."""
    splitter = regex.compile(pattern)
    new_chars_pattern = f"[{_AFTER_UNICODE_16}]"
    for text, has_new_chars in zip(
        texts.to_pylist(),
        pc.match_substring_regex(texts, new_chars_pattern).to_pylist(),
    ):
        if has_new_chars:
            masked = regex.sub(new_chars_pattern, "\N{REPLACEMENT CHARACTER}", text)
            yield [
                text[match.start() : match.end()] for match in splitter.finditer(masked)
            ]
        else:
            yield splitter.findall(text)


def _pack_pairs(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    return left_ids.astype(np.int64) << 32 | right_ids


def _find_merge_pair(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int]:
    """Return the ranks of the two tokens that merge into ``token``, found by applying lower-ranked merges."""
    parts = [bytes([byte]) for byte in token]
    token_rank = ranks[token]
    while len(parts) > 2:
        rank, i = min(
            (ranks.get(parts[i] + parts[i + 1], token_rank), i)
            for i in range(len(parts) - 1)
        )
        if rank >= token_rank:
            raise ValueError(f"{token!r} is no merge of two tokens of lower rank")
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return ranks[parts[0]], ranks[parts[1]]
