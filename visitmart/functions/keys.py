"""Hash keys and predicate helpers."""

import operator
from collections.abc import Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def content_key(columns: Sequence[str]) -> Column:
    """Return the SHA-256 hex digest of the columns, cast to strings and joined with '|'.

    Nulls are encoded as '~': skipping them would give (1, null) and (null, 1) the same key.
    """
    parts = [F.coalesce(F.col(name).cast("string"), F.lit("~")) for name in columns]
    return F.sha2(F.concat_ws("|", *parts), 256)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def is_in_null_safe(column_name: str, values: Collection) -> Column:
    """Check whether a column's value is in ``values``, where ``None`` matches null."""
    if isinstance(values, str):
        raise TypeError(
            f"expected a collection of values for {column_name}, not the text {values!r}"
        )
    in_values = F.col(column_name).isin(sorted(set(values) - {None}))
    return in_values | F.col(column_name).isNull() if None in values else in_values


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with OR."""
    return reduce(operator.or_, conditions, F.lit(False))
