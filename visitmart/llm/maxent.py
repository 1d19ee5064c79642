"""A hashed maximum-entropy language model with a class-factored softmax (Goodman, 2001; Mikolov et al., 2011).

A token is predicted by a hierarchical softmax over a 16-ary tree whose internal nodes are classes and whose leaves are
words. Frequent words are near the root, so a token costs two or three small softmaxes. Each softmax multiplies the
children's unigram probabilities by one hashed row of factors per context feature. With all factors at 1 the model
reduces to the unigram model. The tables grow by one row for each distinct context seen in training.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd

from visitmart.llm.arrays import GOLDEN_GAMMA, factorize, mix64, concat_ranges

BRANCHING_FACTOR = 16

_TABLE_SHIFT = 58
_CACHE_BLOCK_ROWS = 1 << 11


class Feature(NamedTuple):
    """A context feature made of the tokens at the given ``distances`` before the predicted token.

    ``step`` is the step size, which damps the updates of correlated features; a model's steps must sum to less than 2.
    Features too sparse for the lower tree levels set ``within_classes`` to False and apply only at the root.
    """

    distances: tuple[int, ...]
    step: float
    within_classes: bool


BIGRAM = Feature((1,), 1.0, True)
TRIGRAM = Feature((1, 2), 0.4, False)
SKIP_BIGRAM = Feature((2,), 0.4, False)


@dataclass(frozen=True)
class ClassTree:
    """A Huffman tree of classes. Node ids are 0 for the shared rare-word leaf, then one per word, then the classes."""

    words: pd.Index
    places: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, masses: np.ndarray, rare_mass: float) -> "ClassTree":
        """Build the tree from the word hashes in ``words`` and their unigram masses."""
        padding = np.zeros(
            -len(words) % (BRANCHING_FACTOR - 1) if len(words) else BRANCHING_FACTOR - 1
        )
        mass = np.concatenate([[rare_mass], masses, padding])
        nodes = np.arange(len(mass))
        next_node = len(mass)
        merged = []
        while len(nodes) > 1:
            order = np.argsort(mass, kind="stable")
            nodes, mass = nodes[order], mass[order]
            # No new class has less mass than the first, so all nodes up to that mass can be merged in one pass.
            n_classes = (
                np.searchsorted(mass, mass[:BRANCHING_FACTOR].sum(), "right")
                // BRANCHING_FACTOR
            )
            n_merged = n_classes * BRANCHING_FACTOR
            merged.append(
                (
                    nodes[:n_merged].reshape(n_classes, BRANCHING_FACTOR),
                    mass[:n_merged].reshape(n_classes, BRANCHING_FACTOR),
                )
            )
            nodes = np.append(nodes[n_merged:], next_node + np.arange(n_classes))
            mass = np.append(mass[n_merged:], merged[-1][1].sum(axis=1))
            next_node += n_classes
        children, child_masses = map(np.concatenate, zip(*merged))
        child_probs = child_masses / child_masses.sum(axis=1, keepdims=True)
        return cls(
            pd.Index(words),
            np.argsort(children, axis=None),
            child_probs.astype(np.float32),
        )

    def leaves(self, tokens: np.ndarray) -> np.ndarray:
        return (self.words.get_indexer(tokens) + 1).astype(np.int32)

    def choices(
        self, leaves: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, bool]]:
        """Yield (token indices, classes, child indices, is root) for each step of the paths to ``leaves``, bottom-up."""
        root = len(self.shares) - 1
        first_class = len(self.places) + 1 - len(self.shares)
        token_indices = np.arange(len(leaves))
        positions = self.places.take(leaves)
        active = np.flatnonzero(positions < root * BRANCHING_FACTOR)
        active_positions = positions.take(active)
        while len(active):
            classes = active_positions // BRANCHING_FACTOR
            yield active, classes, active_positions - classes * BRANCHING_FACTOR, False
            positions[active] = active_positions = self.places[first_class:].take(
                classes
            )
            below_root = np.flatnonzero(active_positions < root * BRANCHING_FACTOR)
            active = active.take(below_root)
            active_positions = active_positions.take(below_root)
        yield token_indices, np.full(
            len(leaves), root
        ), positions - root * BRANCHING_FACTOR, True


class _Choices(NamedTuple):
    """The branch choices on the tree paths to a batch of tokens, as token, context and child indices."""

    tokens: np.ndarray
    situations: np.ndarray
    members: np.ndarray


class _Contexts(NamedTuple):
    """Distinct pairs of a class and the history the model conditions on there. Root contexts start at ``first_top``.

    All choices in one context have the same scores, so ``windows`` holds one representative window per context.
    """

    windows: np.ndarray
    classes: np.ndarray
    first_top: int


class _GradientCounts(NamedTuple):
    """Observed and expected choice counts for distinct ``keys``. The gradient is their difference."""

    keys: np.ndarray
    rows: np.ndarray
    observed: np.ndarray
    expected: np.ndarray


@dataclass(frozen=True)
class MaxEnt:
    """A model that extends ``base`` (the unigram model if None) with weights for additional ``features``.

    ``factors`` holds the exponentiated weights: a row of ones for unseen contexts, then one row per hash in ``rows``.
    """

    tree: ClassTree
    features: tuple[Feature, ...]
    row_bits: int | None
    base: "MaxEnt | None"
    rows: pd.Index
    factors: np.ndarray

    @classmethod
    def untrained(
        cls,
        tree: ClassTree,
        features: tuple[Feature, ...],
        row_bits: int | None,
        base: "MaxEnt | None",
    ) -> "MaxEnt":
        return cls(
            tree,
            features,
            row_bits,
            base,
            pd.Index([], np.uint64),
            np.ones((1, BRANCHING_FACTOR), np.float32),
        )

    @property
    def depth(self) -> int:
        """The context length in tokens."""
        return max(
            self.base.depth if self.base else 0,
            *(max(feature.distances) for feature in self.features),
        )

    @property
    def nearest(self) -> int:
        """The smallest lookback distance of this model's features, excluding those of ``base``."""
        return min(min(feature.distances) for feature in self.features)

    def log_gains(self, windows: np.ndarray) -> np.ndarray:
        """Return the log10 ratio of model probability to unigram probability for each window's token."""
        choices, contexts = self._grouped(windows)
        scores = self._odds(contexts)
        chosen_scores = scores.take(
            BRANCHING_FACTOR * choices.situations + choices.members
        )
        unigram_probs = self.tree.shares.take(
            BRANCHING_FACTOR * contexts.classes.take(choices.situations)
            + choices.members
        )
        log_ratios = np.log10(
            chosen_scores
            / (_row_totals(scores).take(choices.situations) * unigram_probs)
        )
        return np.bincount(choices.tokens, log_ratios, windows.shape[1])

    def fitted(self, batches: Iterable[Iterable[np.ndarray]], prior: float) -> "MaxEnt":
        """Return a model with its own weights trained from scratch, taking one gradient step per batch of windows.

        Steps are scaled per weight, as in iterative scaling. A weight's observed and expected counts are both smoothed
        by adding ``prior`` and the counts observed for it in earlier batches.
        """
        model = self.untrained(self.tree, self.features, self.row_bits, self.base)
        cumulative_counts = np.full_like(model.factors, prior)
        for chunks in batches:
            tallies = [[] for _ in self.features]
            for windows in chunks:
                for pending, tally in zip(tallies, model._tallies(windows)):
                    pending.append(tally)
                    # Merging after every chunk would take time quadratic in the block size.
                    if sum(len(partial.keys) for partial in pending) > 3 * len(
                        pending[0].keys
                    ):
                        pending[:] = [_merge_counts(pending)]
            if all(tallies):
                model, cumulative_counts = model._stepped(
                    list(map(_merge_counts, tallies)), cumulative_counts
                )
        return replace(model, factors=model.factors[: len(model.rows) + 1])

    def _tallies(self, windows: np.ndarray) -> Iterator[_GradientCounts]:
        """Yield each feature's observed and expected counts for the rows that ``windows`` activate."""
        choices, contexts = self._grouped(windows)
        scores, lookups = self._base_odds(contexts), []
        for start, hashes in self._keys(contexts):
            codes, keys = pd.factorize(hashes)
            rows = self.rows.get_indexer(keys) + 1
            _multiply_factors(scores[start:], self.factors, rows.take(codes))
            lookups.append((start, codes, keys, rows))
        scores *= (
            np.bincount(choices.situations).astype(np.float32) / _row_totals(scores)
        )[:, None]
        for start, codes, keys, rows in lookups:
            active = slice(-windows.shape[1] if start else 0, None)
            flat_indices = (
                BRANCHING_FACTOR * codes.take(choices.situations[active] - start)
                + choices.members[active]
            )
            # Sum each chunk separately: adding 1 to a large float32 count would be lost to rounding.
            observed = np.zeros((len(keys), BRANCHING_FACTOR), np.float32)
            np.add.at(observed.ravel(), flat_indices, np.float32(1))
            yield _GradientCounts(
                keys, rows, observed, _sum_rows_by_code(codes, scores[start:])
            )

    def _stepped(
        self, tallies: list[_GradientCounts], cumulative_counts: np.ndarray
    ) -> tuple["MaxEnt", np.ndarray]:
        """Apply one gradient step to the rows in ``tallies`` and return the updated model and ``cumulative_counts``.

        Both tables are updated in place while they have capacity, and may have unused trailing rows.
        """
        keys = np.concatenate(
            [self.rows.to_numpy(), *(tally.keys[tally.rows == 0] for tally in tallies)]
        )
        n_rows = len(self.rows) + 1
        factors, cumulative_counts = (
            _ensure_capacity(table, n_rows, len(keys) + 1)
            for table in (self.factors, cumulative_counts)
        )
        for feature, tally in zip(self.features, tallies):
            unseen = tally.rows == 0
            target_rows = np.where(unseen, n_rows - 1 + np.cumsum(unseen), tally.rows)
            n_rows += np.count_nonzero(unseen)
            for block in _iter_cache_blocks(len(target_rows)):
                prior_counts = cumulative_counts.take(tally.rows[block], axis=0)
                observed = tally.observed[block] + prior_counts
                update = observed / (tally.expected[block] + prior_counts)
                if feature.step != 1:
                    update **= np.float32(feature.step)
                update *= factors.take(tally.rows[block], axis=0)
                _put_rows(
                    factors, target_rows[block], update.clip(1e-6, 1e6, out=update)
                )
                _put_rows(cumulative_counts, target_rows[block], observed)
        return replace(self, rows=pd.Index(keys), factors=factors), cumulative_counts

    def _grouped(self, windows: np.ndarray) -> tuple[_Choices, _Contexts]:
        """Return the choices that any weights apply to, with root choices last, and their distinct contexts."""
        *lower_levels, root_level = (
            level[:3] for level in self.tree.choices(windows[0])
        )
        tokens, classes, children = map(
            np.concatenate,
            zip(*(lower_levels if self._distances(False) else []), root_level),
        )
        split = len(tokens) - windows.shape[1]
        lower_ids = self._situation_ids(windows, tokens[:split], classes[:split], False)
        first_root_id = lower_ids.max(initial=-1) + 1
        ids = np.append(
            lower_ids,
            first_root_id
            + self._situation_ids(windows, tokens[split:], classes[split:], True),
        )
        representatives = np.empty(ids.max(initial=-1) + 1, np.int64)
        representatives[ids] = np.arange(len(ids))
        contexts = _Contexts(
            windows.take(tokens.take(representatives), axis=1),
            classes.take(representatives),
            first_root_id,
        )
        return _Choices(tokens, ids, children), contexts

    def _situation_ids(
        self,
        windows: np.ndarray,
        tokens: np.ndarray,
        classes: np.ndarray,
        at_root: bool,
    ) -> np.ndarray:
        ids = classes
        for distance in sorted(self._distances(at_root)):
            ids = factorize(
                (
                    ids.view(np.uint64) << 32
                    | windows[distance].view(np.uint32).take(tokens)
                )
                * GOLDEN_GAMMA
            )
        return ids

    def _distances(self, at_root: bool) -> set[int]:
        """Return the lookback distances that the scores depend on, either at the root or below it."""
        feature_distances = (
            feature.distances
            for feature in self.features
            if at_root or feature.within_classes
        )
        return (self.base._distances(at_root) if self.base else set()).union(
            *feature_distances
        )

    def _odds(self, contexts: _Contexts) -> np.ndarray:
        scores = self._base_odds(contexts)
        for start, keys in self._keys(contexts):
            _multiply_factors(
                scores[start:], self.factors, self.rows.get_indexer(keys) + 1
            )
        return scores

    def _base_odds(self, contexts: _Contexts) -> np.ndarray:
        return (
            self.base._odds(contexts)
            if self.base
            else self.tree.shares.take(contexts.classes, axis=0)
        )

    def _keys(self, contexts: _Contexts) -> Iterator[tuple[int, np.ndarray]]:
        """Yield, per feature, the start index of its contexts and their hashes, prefixed with the feature id."""
        for feature_id, feature in enumerate(self.features, 1):
            start = 0 if feature.within_classes else contexts.first_top
            windows = contexts.windows[:, start:]
            hashes = contexts.classes[start:].view(np.uint64) * GOLDEN_GAMMA
            for distance in feature.distances:
                hashes = mix64(hashes + windows[distance].view(np.uint32))
            if self.row_bits is not None:
                hashes = mix64(
                    mix64(windows[self.nearest]) + (hashes >> 64 - self.row_bits)
                )
            yield start, hashes >> 64 - _TABLE_SHIFT | np.uint64(
                feature_id << _TABLE_SHIFT
            )


def build_context_windows(
    leaves: np.ndarray, token_counts: np.ndarray, depth: int
) -> np.ndarray:
    """Build one column per token, where row ``d`` is the leaf ``d`` tokens back, or -1 before the start of the text."""
    positions = concat_ranges(0, token_counts)
    return np.stack(
        [
            np.where(positions >= lag, np.roll(leaves, lag), -1)
            for lag in range(depth + 1)
        ]
    )


def _merge_counts(tallies: list[_GradientCounts]) -> _GradientCounts:
    """Sum one or more partial counts of a feature by key."""
    if len(tallies) == 1:
        return tallies[0]
    codes, keys = pd.factorize(np.concatenate([tally.keys for tally in tallies]))
    total = _GradientCounts(
        keys,
        np.empty(len(keys), np.int64),
        *np.zeros((2, len(keys), BRANCHING_FACTOR), np.float32),
    )
    for tally, indices in zip(
        tallies, np.split(codes, np.cumsum([len(tally.keys) for tally in tallies]))
    ):
        total.rows[indices] = tally.rows
        _put_rows(
            total.observed,
            indices,
            total.observed.take(indices, axis=0) + tally.observed,
        )
        _put_rows(
            total.expected,
            indices,
            total.expected.take(indices, axis=0) + tally.expected,
        )
    return total


def _sum_rows_by_code(codes: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Sum the rows of ``matrix`` by code. Codes must be numbered from 0 in order of first appearance."""
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    sums = matrix.compress(is_first, axis=0)
    repeats = np.flatnonzero(~is_first)
    # Scattering pairs of floats as complex numbers halves the number of indices.
    pairs = sums.view(np.complex64).ravel()
    columns = np.tile(np.arange(BRANCHING_FACTOR // 2), _CACHE_BLOCK_ROWS)
    for block in _iter_cache_blocks(len(repeats)):
        flat_indices = np.repeat(
            BRANCHING_FACTOR // 2 * codes.take(repeats[block]), BRANCHING_FACTOR // 2
        )
        flat_indices += columns[: len(flat_indices)]
        np.add.at(
            pairs,
            flat_indices,
            matrix.take(repeats[block], axis=0).view(np.complex64).ravel(),
        )
    return sums


def _iter_cache_blocks(n_rows: int) -> Iterator[slice]:
    """Yield row slices small enough to stay in the CPU cache between operations."""
    return (
        slice(start, start + _CACHE_BLOCK_ROWS)
        for start in range(0, n_rows, _CACHE_BLOCK_ROWS)
    )


def _multiply_factors(
    scores: np.ndarray, factors: np.ndarray, rows: np.ndarray
) -> None:
    for block in _iter_cache_blocks(len(rows)):
        scores[block] *= factors.take(rows[block], axis=0)


def _ensure_capacity(
    table: np.ndarray, used_rows: int, required_rows: int
) -> np.ndarray:
    """Return ``table`` if large enough, else a larger one with the same used rows. Unwritten rows take no memory."""
    if required_rows <= len(table):
        return table
    resized = np.empty((4 * required_rows, BRANCHING_FACTOR), table.dtype)
    resized[:used_rows] = table[:used_rows]
    return resized


def _put_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Assign ``matrix[rows] = values``, copying each row as a single element for speed."""
    row_dtype = f"V{BRANCHING_FACTOR * matrix.itemsize}"
    matrix.view(row_dtype).put(rows, values.view(row_dtype))


def _row_totals(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij->i", matrix)
