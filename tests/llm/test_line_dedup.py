"""Test the banded edit distance and the edit similarity join against a full Levenshtein computation."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    collect_by_id,
    make_corpus,
    prose,
    with_conflicting_columns,
    split_words,
)
from visitmart.llm.edit_distance import within_edit_distance
from visitmart.llm.line_dedup import drop_duplicate_lines, find_duplicate_lines
from visitmart.llm.line_templates import split_buckets


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_char != right_char),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def add_typos(line, rng):
    """Apply up to three random character edits to the line."""
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "🙂"])
            + line[pos + rng.randrange(2) :]
        )
    return line


@settings(max_examples=1500, deadline=None)
@given(st.text("ab🙂", max_size=10), st.text("ab🙂", max_size=10), st.integers(0, 5))
def test_banded_edit_distance_matches_reference(left, right, max_edits):
    assert within_edit_distance(left, right, max_edits) == (
        edit_distance(left, right) <= max_edits
    )


@pytest.mark.parametrize(
    ("max_edits", "tile_side"), [(2, 512), (3, 3), (1, 512), (2, 1)]
)
def test_duplicate_lines_match_brute_force(spark, max_edits, tile_side):
    rng = random.Random(max_edits)
    originals = [
        prose(seed)[:length]
        for seed, length in enumerate([3, 22, 24, 25, 31, 32, 33, 40])
    ] + ["ab" * 16, " "]
    lines = [add_typos(rng.choice(originals), rng) for _ in range(240)]
    expected = set()
    for i, line in enumerate(lines):
        long_enough = (other for other in lines[:i] if min(len(other), len(line)) >= 24)
        candidates = (other for other in long_enough if abs(len(other) - len(line)) < 4)
        if split_words(line) and (
            line in lines[:i]
            or any(edit_distance(line, other) <= max_edits for other in candidates)
        ):
            expected.add((*divmod(i, 6), line in lines[:i]))
    docs = make_corpus(
        spark,
        ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)],
    )
    assert sorted(
        find_duplicate_lines(docs, max_edits, tile_side=tile_side).collect()
    ) == sorted(expected)


def collect_split_buckets(spark, lines, max_edits):
    rows = [(doc_id, 0, 0, True, line) for doc_id, line in enumerate(lines)]
    schema = "doc_id long, line_no int, bucket long, indexed boolean, line string"
    return split_buckets(spark.createDataFrame(rows, schema), max_edits).collect()


def make_templated_lines(count):
    """Generate synthetic lines that share one template."""
    rng = random.Random(0)
    return [
        f"Thank you for your order, which has the number {rng.getrandbits(60):015x}."
        for _ in range(count)
    ]


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_pairs_within_max_edits_share_a_bucket_after_split(spark, max_edits):
    rng = random.Random(max_edits)
    lines = [
        add_typos(line, rng)
        for line in [*make_templated_lines(6), "ab" * 16, "a" * 40] * 25
    ]
    probe_buckets = defaultdict(set)
    index_buckets = defaultdict(set)
    for entry in collect_split_buckets(spark, lines, max_edits):
        probe_buckets[entry.doc_id].add(entry.bucket)
        if entry.indexed:
            index_buckets[entry.doc_id].add(entry.bucket)
    for (shorter_id, shorter), (longer_id, longer) in itertools.permutations(
        enumerate(lines), 2
    ):
        if len(shorter) <= len(longer) and within_edit_distance(
            shorter, longer, max_edits
        ):
            assert index_buckets[shorter_id] & probe_buckets[longer_id]


def test_templated_lines_split_into_small_buckets_without_missing_near_duplicates(
    spark,
):
    lines = make_templated_lines(3000)
    assert (
        max(
            Counter(
                entry.bucket for entry in collect_split_buckets(spark, lines, 2)
            ).values()
        )
        < 10
    )
    lines += [line[:-9] + line[-8:] + "!" for line in lines[:20]]
    assert collect_by_id(
        find_duplicate_lines(make_corpus(spark, lines)), "exact"
    ) == dict.fromkeys(range(3000, 3020), False)


def test_removes_only_duplicate_lines_from_edge_case_rows(spark):
    long_line = prose(1, 20_000, line_words=20_000)
    many_lines = "\n".join(map(str, range(50_000)))
    texts = [
        None,
        "",
        "a\n\n \na\n\nb\n",
        "b",
        long_line,
        f"x{long_line}x\nend",
        many_lines,
        f"{many_lines}\nc",
    ]
    docs = make_corpus(spark, texts)
    docs = with_conflicting_columns(
        docs.union(docs).union(make_corpus(spark, ["a"], doc_id=[None])),
        "line",
        "lines",
        "n_near",
    )
    assert collect_by_id(
        drop_duplicate_lines(docs), "text", "n_lines", "n_exact", "n_near"
    ) == {
        0: (None, 0, 0, 0),
        1: ("", 1, 0, 0),
        2: ("a\n\n \n\nb\n", 7, 1, 0),
        3: ("", 1, 1, 0),
        4: (long_line, 1, 0, 0),
        5: ("end", 2, 0, 1),
        6: (many_lines, 50_000, 0, 0),
        7: ("c", 50_001, 50_000, 0),
    }


def test_rejects_min_chars_too_small_for_segments(spark):
    with pytest.raises(ValueError, match="too small"):
        find_duplicate_lines(make_corpus(spark, []), min_chars=5)
