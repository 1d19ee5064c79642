"""Test the shared operator utilities: hashing, chunking, tiling, connected components and the staging workspace."""

import itertools
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import collect_by_id, make_corpus, with_conflicting_columns
from visitmart.llm.arrays import get_string_buffers, hash_spans
from visitmart.llm.batches import iter_chunks
from visitmart.llm.components import connected_components
from visitmart.llm.corpus import (
    sample_labelled_documents,
    deduplicate_by_id,
    staged,
    workspace,
)
from visitmart.llm.tiles import iter_tile_pairs, split_into_tiles


@given(st.lists(st.text("a\x00", max_size=20), min_size=1))
def test_hashes_match_iff_spans_are_equal(spans):
    data, offsets = get_string_buffers(pa.array([*spans, "end"]))
    hashes = hash_spans(data, offsets[:-2], np.diff(offsets)[:-1]).tolist()
    assert len(set(hashes)) == len(set(spans)) == len(set(zip(hashes, spans)))


def test_chunks_preserve_groups_across_batches():
    keys = [1, 1, 1, 1, 1, 2, 3, 3, 3, 4]
    batches = pa.table({"key": keys, "text": ["0123456789"] * 10}).to_batches(2)
    chunk_keys = [chunk["key"].to_pylist() for chunk in iter_chunks(batches, 5, "key")]
    assert chunk_keys == [[1] * 5, [2], [3] * 3, [4]]


def test_tiles_are_bounded_and_yield_each_probe_index_pair_once(spark):
    entries = [
        (min(member // 2, 3), member, member % 3 > 0, member % 4 > 0)
        for member in range(200)
    ]
    df = spark.createDataFrame(
        entries, "bucket long, member long, probes boolean, indexed boolean"
    )
    (batch,) = (
        split_into_tiles(df, ["member"], 16)
        .toArrow()
        .sort_by("tile")
        .combine_chunks()
        .to_batches()
    )
    members = batch["member"].to_numpy()
    pairs = [
        pair
        for left, right in iter_tile_pairs(batch)
        for pair in zip(members[left], members[right])
    ]
    expected = [
        (a[1], b[1])
        for a, b in itertools.product(entries, entries)
        if a[0] == b[0] and a[2] and b[3]
    ]
    assert sorted(pairs) == sorted(expected)
    assert np.unique(batch["tile"], return_counts=True)[1].max() <= 48


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *itertools.pairwise(chain),
        *((500, leaf) for leaf in range(100, 200)),
        (900, 900),
    ]
    roots = connected_components(
        spark.createDataFrame(edges, "one long, other long"), staged
    )
    expected = dict.fromkeys(range(-19, 20), -20) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )
    assert collect_by_id(roots, "root", key="node") == expected


def test_deduplicate_by_id_keeps_row_with_max_value(spark):
    docs = with_conflicting_columns(
        make_corpus(spark, ["a", "b", None, "c"], doc_id=[1, 1, 1, None]),
        "row",
        "order",
    )
    deduplicated_df = deduplicate_by_id(docs, "doc_id", "text")
    assert deduplicated_df.columns == docs.columns and collect_by_id(
        deduplicated_df, "text"
    ) == {1: "b"}


def test_labelled_sample_fills_limit_with_existing_documents(spark):
    labels = spark.createDataFrame(
        [(doc_id, 1) for doc_id in range(900)] + [(3, None)], "doc_id long, label int"
    )
    assert (
        len(
            collect_by_id(
                sample_labelled_documents(
                    make_corpus(spark, ["text"] * 30), labels, 20
                ),
                "label",
            )
        )
        == 20
    )


def test_workspace_removes_staged_tables_on_exit(spark):
    with workspace(spark) as materialize:
        staged_file = Path(
            materialize(spark.range(1)).inputFiles()[0].removeprefix("file://")
        )
        assert staged_file.exists()
    assert not staged_file.exists()
