"""Query registry. A query is a public function ``(spark, location, ...)`` in a package's ``queries`` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from visitmart.audits import queries as audits
from visitmart.models import queries as models
from visitmart.plans import queries as plans
from visitmart.reports import queries as reports
from visitmart.sources import queries as sources
from visitmart.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (sources, plans, audits, reports, streaming, models)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
