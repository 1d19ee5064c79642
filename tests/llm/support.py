"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es".split(),
    "de": "sch ein ung ich ber keit ge zu ü ä tz pf".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ть".split(),
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, words: int = 60, lang: str = "en", line_words: int = 15) -> str:
    """Generate random text from the syllables of the given language."""
    rng = random.Random(seed)
    generated = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    ]
    return "\n".join(
        " ".join(generated[start : start + line_words])
        for start in range(0, words, line_words)
    )


def replace_random_words(text: str, n_replacements: int, seed: int) -> str:
    """Replace randomly chosen words with unique placeholders and return the text as a single line."""
    words = split_words(text)
    for i in random.Random(seed).sample(range(len(words)), n_replacements):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "x",
    "12345 !!! 678",
    "nul\x00inside, no break and em\x1cspace\x85",
    "日本語のテキスト 🙂🙂 é́ İß",
    "twice\r\ntwice\r\ntwice",
    "a" * 3000,
    "tie tie " * 200,
    "tie tie " * 200,
    prose(-1, 30_000),
]


def make_corpus(
    spark: SparkSession, texts: list, parts: int = 3, **columns: list
) -> DataFrame:
    """Build a documents DataFrame from ``texts``, with ids starting at 0 unless ``doc_id`` is given."""
    defaults = {
        "doc_id": range(len(texts)),
        "lang": ["en"] * len(texts),
        "source": ["web"] * len(texts),
    }
    data = (
        defaults
        | {
            "text": texts,
            "n_chars": [None if text is None else len(text) for text in texts],
        }
        | columns
    )
    return spark.createDataFrame(
        pa.Table.from_pydict(data, DOCUMENT_SCHEMA)
    ).repartition(parts)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns whose names collide with those an operator uses."""
    return df.withColumns(
        {name: F.create_map(F.lit("of"), F.lit("no use")) for name in names}
    )


def collect_by_id(df: DataFrame, *columns: str, key: str = "doc_id") -> dict:
    """Collect a dict from id to column value (a tuple for multiple columns), asserting that ids are unique."""
    rows = df.select(key, *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def reference_connected_components(
    ids: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    roots = {node: node for node in ids}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if roots[src] != roots[dst]
    ]:
        for src, dst in unmerged_edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots
