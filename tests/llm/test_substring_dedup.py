"""Tests comparing column-wise BWT construction with a naive suffix sort, and substring dedup with brute force."""

import itertools
import os
import random
import re

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    prose,
    with_conflicting_columns,
)
from visitmart.llm.collection_bwt import build_bwt
from visitmart.llm.substring_dedup import remove_repeated_substrings


def brute_force_dedup(texts, length):
    seen, results = set(), {}
    for doc_id, data in enumerate((text or "").encode() for text in texts):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = (
            len(data),
            sum(removal_mask),
            [run.span() for run in re.finditer(b"\1+", removal_mask)],
            kept_bytes,
        )
    return results


def collect_deduplicated(docs, **options):
    return collect_by_id(
        remove_repeated_substrings(docs, **options),
        "n_bytes",
        "n_removed",
        "spans",
        "kept",
    )


def test_bwt_construction_matches_naive_suffix_sort(tmp_path):
    rng, texts = random.Random(0), []
    for _ in range(60):
        alphabet = rng.choice([[1], [1, 2], [1, 2, 3, 700]])
        strings = [
            [*rng.choices(alphabet, k=rng.randrange(14)), 0]
            for _ in range(rng.randint(1, 9))
        ]
        texts.append([0, *itertools.chain(*strings)])
    for result, text in zip(
        build_bwt(map(np.array, texts), tmp_path.as_uri()), texts, strict=True
    ):
        suffixes, offsets = zip(
            *sorted((text[i : text.index(0, i)], i) for i in range(1, len(text)))
        )
        assert result.suffixes.tolist() == list(offsets)
        assert result.bwt.tolist() == [text[i - 1] for i in offsets]
        assert result.lcp.tolist() == [
            0,
            *(len(os.path.commonprefix(pair)) for pair in itertools.pairwise(suffixes)),
        ]
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("length", "max_group"), [(100, 4096), (100, 12), (13, 4096), (50, 40)]
)
def test_substring_removal_matches_brute_force(spark, length, max_group):
    rng = random.Random(length)
    passage = prose(1, 80, "de")

    def make_fragment():
        start = rng.randrange(len(passage))
        excerpt = passage[
            start : start
            + rng.choice([length - 8, length - 1, length, length + 1, 3 * length])
        ]
        periodic = rng.choice(["\0", "ab"]) * rng.randrange(130)
        return rng.choice(
            [excerpt, excerpt, passage[:70], prose(rng.random(), 8), periodic]
        )

    texts = [
        "".join(make_fragment() for _ in range(rng.randrange(6))) for _ in range(150)
    ]
    assert collect_deduplicated(
        make_corpus(spark, texts), length=length, max_group=max_group
    ) == brute_force_dedup(texts, length)


def test_handles_edge_case_rows_and_duplicates_spanning_chunks(spark):
    passage = prose(7)[:120]
    texts = [
        *EDGE_CASE_TEXTS,
        f"start {EDGE_CASE_TEXTS[-1][1000:150_000]} end",
        passage[:60],
        passage[60:],
        passage,
        "b" * 70_000,
    ]
    docs = make_corpus(spark, texts)
    docs = with_conflicting_columns(
        docs.union(docs).union(make_corpus(spark, [passage], doc_id=[None])),
        "bytes",
        "base",
        "kept",
    )
    assert collect_deduplicated(docs) == brute_force_dedup(texts, 100)
