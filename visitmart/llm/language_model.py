"""Train a maximum-entropy language model on a full corpus and score documents with it.

A text is tokenized into ASCII-lowercased words followed by one end token. Tokens are identified by 64-bit hashes. The
unigram counts stay in a DataFrame regardless of vocabulary size; the most frequent ones, the class tree and the
skip-gram weights are broadcast.

An n-gram weight applies only to the tokens that follow one particular word. Tokens are therefore partitioned into
blocks by their preceding word, and each block fits and applies its own weights. The block count grows with the corpus.
"""

import math
import pickle
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitmart.functions.measures import coalesce_zero
from visitmart.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_string_buffers,
    columns_to_numpy,
    row_sums,
    find_runs,
)
from visitmart.llm.batches import (
    Columns,
    with_computed_columns,
    map_chunks,
    text_column,
)
from visitmart.llm.corpus import SHUFFLE_CLEANUP_CONF, Stage, staged, workspace
from visitmart.llm.maxent import (
    BIGRAM,
    BRANCHING_FACTOR,
    SKIP_BIGRAM,
    TRIGRAM,
    ClassTree,
    Feature,
    MaxEnt,
    build_context_windows,
)
from visitmart.llm.texts import Texts
from visitmart.llm.word_blocks import (
    PACKED_BATCH_SCHEMA,
    Turns,
    to_matrix_tiles,
    map_blocks,
    concat_tiles,
)
from visitmart.session import default_settings

END_TOKEN = 0
MIN_TOKEN_COUNT = 3

_BATCH_BYTES = 1 << 17
_DEAL_BYTES = 1 << 21
# Score blocks in this many separate jobs to limit the shuffle data on disk at any one time.
_WAVES = 3
# Sum gains as integer multiples of this unit (fixed point) so the result is independent of summation order.
_GAIN_UNIT = 2.0**-24
_ROWS_PER_SUM = 1 << 13


@dataclass(frozen=True)
class LanguageModel:
    """Unigram ``counts`` for all ``distinct`` tokens, in-memory counts for the ``common`` ones, and model weights.

    The base model of ``maxent`` holds the skip-gram weights. The n-gram weights would be many times larger than the
    corpus, so their packed training batches (``parcels``) are stored instead, and each block is fitted on demand.
    """

    counts: DataFrame
    total: int
    distinct: int
    common: pd.Series
    maxent: MaxEnt
    parcels: DataFrame
    blocks: int
    rounds: int
    prior: float


def train_language_model(
    docs: DataFrame,
    features: tuple[Feature, ...] = (BIGRAM, TRIGRAM, SKIP_BIGRAM),
    rounds: int = 4,
    row_bits: int | None = None,
    prior: float = 2.0,
    max_words: int | None = None,
    max_common: int = 1 << 20,
    block_tokens: int = 1 << 18,
) -> LanguageModel:
    """Train on the full ``text`` of every document, in a single pass of ``rounds`` gradient updates.

    Each round takes one step along the exact gradient of its subset of the documents, so up to rounding error the model
    is independent of the number of tasks and of ``block_tokens``. Features with the same nearest context word are
    fitted jointly, on top of those with more distant context. ``prior`` is a pseudocount that regularizes the weights.
    Words seen at least three times are predicted individually from their context; rarer words form a single class,
    within which they keep their unigram proportions. Every context has its own weights. Counts for up to ``max_common``
    tokens are collected to the driver; the rest are looked up by join. Null text is treated as empty, and rows are not
    deduplicated.

    For a coarser model, ``max_words`` caps the number of individually predicted words, and ``row_bits`` makes contexts
    with the same nearest word share ``2 ** row_bits`` weight rows.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(rounds)).alias("turn"), text_column()
    )
    partial_counts = map_chunks(
        texts.select("text"), _count_tokens, "token long, uses long", 8 << 20
    )
    counts = staged(partial_counts.groupBy("token").agg(F.sum("uses").alias("uses")))
    total_tokens, vocab_size = counts.agg(
        coalesce_zero(F.sum("uses")), F.count("*")
    ).first()

    smoothed_counts = (
        _collect_counts_above(counts, MIN_TOKEN_COUNT - 1).iloc[:max_words] + 1
    )
    tree = ClassTree.of(
        smoothed_counts.index.to_numpy(),
        smoothed_counts.to_numpy(),
        total_tokens + vocab_size + 1 - smoothed_counts.sum(),
    )
    num_blocks = max(1, math.ceil(total_tokens / block_tokens))
    distances = sorted({min(feature.distances) for feature in features}, reverse=True)
    depth = max(max(feature.distances) for feature in features)

    with _scoped_broadcast(spark, tree) as tree_broadcast:

        def pack_by_block(slab: pa.RecordBatch) -> Columns:
            tokens, lengths = _tokenize(slab["text"])
            windows = build_context_windows(
                tree_broadcast.value.leaves(tokens), lengths, depth
            )
            return to_matrix_tiles(
                windows,
                windows[distances[-1]] % num_blocks,
                np.repeat(slab["turn"].to_numpy(), lengths),
            )

        training_batches = staged(
            map_chunks(
                texts.sortWithinPartitions("turn"),
                pack_by_block,
                PACKED_BATCH_SCHEMA,
                2 * _DEAL_BYTES,
            )
        )

    maxent = None
    for distance in distances:
        feature_group = tuple(
            feature for feature in features if min(feature.distances) == distance
        )
        base_model = (
            _fit_and_collect(maxent, training_batches, num_blocks, prior)
            if maxent
            else None
        )
        maxent = MaxEnt.untrained(tree, feature_group, row_bits, base_model)
    common_counts = _most_common_tokens(counts, max_common)
    return LanguageModel(
        counts,
        total_tokens,
        vocab_size,
        common_counts,
        maxent,
        training_batches,
        num_blocks,
        rounds,
        prior,
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities per text.

    ``base_score`` comes from the unigram model with add-one smoothing, and ``score`` from the full model.
    Null or empty text is scored as a single end token. Each row is scored independently and in full, regardless of its
    ID or length, so duplicate rows get the same scores and empty input gives empty output. Other columns are ignored.
    Every call refits the model's blocks, so score as many documents per call as possible.
    """
    spark = docs.sparkSession
    schema = "n_tokens long, n_common long, log_common double, leaves binary, others array<long>"
    n_common = len(model.common)
    n_words = len(model.maxent.tree.words)
    # Both vocabularies are sorted by count, so an index into the longer one is valid for both.
    words = max(model.common.index, model.maxent.tree.words, key=len)
    with workspace(spark) as stage:
        with _scoped_broadcast(
            spark, (words, np.log10(model.common.to_numpy() + 1.0))
        ) as vocab_broadcast:

            def look_up_tokens(texts: pa.Array) -> Columns:
                vocab, log_counts = vocab_broadcast.value
                tokens, counts = _tokenize(texts)
                indices = vocab.get_indexer(tokens).astype(np.int32)
                is_common = (indices >= 0) & (indices < n_common)
                common_per_doc = row_sums(is_common, counts)
                log_common = row_sums(
                    log_counts.take(indices[is_common]), common_per_doc
                )
                leaves = to_binary_array(
                    np.where(indices < n_words, indices + 1, 0).view(np.uint8),
                    4 * counts,
                )
                return [
                    counts,
                    common_per_doc,
                    log_common,
                    leaves,
                    to_list_array(tokens[~is_common], counts - common_per_doc),
                ]

            scored = with_computed_columns(
                docs.select("doc_id", "text"), look_up_tokens, schema, _BATCH_BYTES
            ).drop("text")
            scored = stage(scored.withColumn("row", F.monotonically_increasing_id()))
        gains = _compute_gains(scored.select("row", "n_tokens", "leaves"), model, stage)
        rare_tokens = scored.select("row", F.explode("others").alias("token")).join(
            model.counts, "token"
        )
        log_rare = F.sum(F.log10(F.col("uses") + 1)).alias("log_rare")
        rare_stats = rare_tokens.groupBy("row").agg(
            F.count("*").alias("n_rare"), log_rare
        )
        log_total = math.log10(model.total + model.distinct + 1)
        base_score = (
            F.col("log_common")
            + coalesce_zero(F.col("log_rare"))
            - F.col("n_tokens") * log_total
        )
        return staged(
            scored.join(rare_stats, "row", "left")
            .join(gains, "row")
            .select(
                "doc_id",
                "n_tokens",
                (F.col("n_common") + coalesce_zero(F.col("n_rare"))).alias("n_known"),
                base_score.alias("base_score"),
                (base_score + F.col("gain")).alias("score"),
            )
        )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, n_words = Texts.of(pc.ascii_lower(texts)).words()
    return np.insert(words.view(np.int64), np.cumsum(n_words), END_TOKEN), n_words + 1


def _count_tokens(slab: pa.RecordBatch) -> Columns:
    return pc.value_counts(_tokenize(slab["text"])[0]).flatten()


def _most_common_tokens(counts: DataFrame, limit: int) -> pd.Series:
    """Return the counts of up to ``limit`` most frequent tokens, descending. Ties that span the limit are excluded."""
    cumulative_tokens = F.sum("count").over(Window.orderBy(F.desc("uses")))
    histogram = (
        counts.groupBy("uses").count().withColumn("as_common", cumulative_tokens)
    )
    (threshold,) = (
        histogram.where(F.col("as_common") > limit)
        .agg(coalesce_zero(F.max("uses")))
        .first()
    )
    return _collect_counts_above(counts, threshold)


def _collect_counts_above(counts: DataFrame, threshold: int) -> pd.Series:
    table = (
        counts.where(F.col("uses") > threshold)
        .toArrow()
        .sort_by([("uses", "descending"), ("token", "ascending")])
    )
    return pd.Series(*columns_to_numpy(table, "uses", "token"))


def _fit_and_collect(
    maxent: MaxEnt, training_batches: DataFrame, num_blocks: int, prior: float
) -> MaxEnt:
    """Fit a model in blocks partitioned by its nearest context word, and merge their weights on the driver."""
    spark = training_batches.sparkSession
    nearest = maxent.nearest

    def repack_by_block(slab: pa.RecordBatch) -> Columns:
        windows = concat_tiles(slab.to_pylist())
        windows[1:nearest] = 0
        return to_matrix_tiles(
            windows,
            windows[nearest] % num_blocks,
            np.repeat(*columns_to_numpy(slab, "turn", "tokens")),
        )

    with _scoped_broadcast(spark, maxent) as maxent_broadcast, default_settings(
        spark, SHUFFLE_CLEANUP_CONF
    ):

        def fit_block(turns: Turns) -> Iterator[Columns]:
            block_model = maxent_broadcast.value.fitted(
                (chunks for _, chunks in turns), prior
            )
            widths = np.full(len(block_model.rows), block_model.factors[0].nbytes)
            yield [
                block_model.rows.to_numpy().view(np.int64),
                to_binary_array(block_model.factors[1:].ravel().view(np.uint8), widths),
            ]

        repacked_batches = map_chunks(
            training_batches, repack_by_block, PACKED_BATCH_SCHEMA, 2 * _DEAL_BYTES
        )
        weights = map_blocks(
            repacked_batches, fit_block, "key long, factors binary"
        ).toArrow()
    keys = np.sort(weights["key"].to_numpy())
    factors = np.ones((len(keys) + 1, BRANCHING_FACTOR), np.float32)
    for batch in filter(len, weights.to_batches()):
        rows = np.searchsorted(keys, batch["key"].to_numpy()) + 1
        factors[rows] = (
            get_string_buffers(batch["factors"])[0]
            .view(np.float32)
            .reshape(-1, BRANCHING_FACTOR)
        )
    return replace(maxent, rows=pd.Index(keys.view(np.uint64)), factors=factors)


def _compute_gains(
    tokenized_docs: DataFrame, model: LanguageModel, stage: Stage
) -> DataFrame:
    """Compute the log10 ratio of full-model to unigram probability for each ``row`` from its ``leaves``."""
    num_blocks, prior, scoring_round = model.blocks, model.prior, model.rounds
    depth, nearest = model.maxent.depth, model.maxent.nearest

    def compute_wave_gains(wave: int, maxent_broadcast: Broadcast) -> DataFrame:
        def pack_by_block(slab: pa.RecordBatch) -> Columns:
            row_ids, counts = columns_to_numpy(slab, "row", "n_tokens")
            windows = build_context_windows(
                get_string_buffers(slab["leaves"])[0].view(np.int32), counts, depth
            )
            block_ids = windows[nearest] % num_blocks
            indices = np.flatnonzero(block_ids % _WAVES == wave)
            row_id_halves = _split_int64(np.repeat(row_ids, counts)[indices])
            return to_matrix_tiles(
                np.vstack([windows.take(indices, axis=1), row_id_halves]),
                block_ids[indices],
                np.full(len(indices), scoring_round),
            )

        def score_block(turns: Turns) -> Iterator[Columns]:
            scoring_chunks = ()

            def iter_training_rounds() -> Iterator[Iterator[np.ndarray]]:
                nonlocal scoring_chunks
                for round_id, chunks in turns:
                    if round_id == scoring_round:
                        scoring_chunks = chunks
                        return
                    yield chunks

            maxent = maxent_broadcast.value.fitted(iter_training_rounds(), prior)
            for chunk in scoring_chunks:
                row_ids = _combine_int32_pairs(chunk[-2:])
                starts, counts = find_runs(row_ids)
                gain_units = row_sums(
                    np.rint(maxent.log_gains(chunk[:-2]) / _GAIN_UNIT).astype(np.int64),
                    counts,
                )
                partial_sums = np.vstack(
                    [_split_int64(row_ids[starts]), _split_int64(gain_units)]
                )
                yield to_matrix_tiles(
                    partial_sums,
                    row_ids[starts] // _ROWS_PER_SUM,
                    np.zeros_like(starts),
                )

        training_batches = model.parcels.where(F.col("block") % _WAVES == wave)
        return stage(
            map_blocks(
                training_batches.union(
                    map_chunks(
                        tokenized_docs, pack_by_block, PACKED_BATCH_SCHEMA, _DEAL_BYTES
                    )
                ),
                score_block,
                PACKED_BATCH_SCHEMA,
            )
        )

    with _scoped_broadcast(
        tokenized_docs.sparkSession, model.maxent
    ) as maxent_broadcast:
        wave_gains = [
            compute_wave_gains(wave, maxent_broadcast)
            for wave in range(min(_WAVES, num_blocks))
        ]
    return stage(
        map_blocks(
            reduce(DataFrame.union, wave_gains), _sum_gains, "row long, gain double"
        )
    )


def _sum_gains(turns: Turns) -> Iterator[Columns]:
    """Sum the partial gains from all blocks for one range of row IDs."""
    row_ids = np.full(_ROWS_PER_SUM, -1)
    gain_units = np.zeros(_ROWS_PER_SUM, np.int64)
    for _, chunks in turns:
        for chunk in chunks:
            chunk_row_ids = _combine_int32_pairs(chunk[:2])
            offsets = chunk_row_ids % _ROWS_PER_SUM
            row_ids[offsets] = chunk_row_ids
            np.add.at(gain_units, offsets, _combine_int32_pairs(chunk[2:]))
    yield [row_ids[row_ids >= 0], gain_units[row_ids >= 0] * _GAIN_UNIT]


def _split_int64(values: np.ndarray) -> np.ndarray:
    return values.view(np.int32).reshape(-1, 2).T


def _combine_int32_pairs(halves: np.ndarray) -> np.ndarray:
    return np.stack(list(halves), axis=1).view(np.int64).ravel()


@dataclass(frozen=True)
class _PickledWithPackage:
    """Wrapper that unpickles as ``value``, even on executors where this package is not installed."""

    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


@contextmanager
def _scoped_broadcast(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast ``value`` and destroy the broadcast on exit. It is loaded once per worker rather than once per task."""
    broadcast = spark.sparkContext.broadcast(_PickledWithPackage(value))
    try:
        yield broadcast
    finally:
        broadcast.destroy()
