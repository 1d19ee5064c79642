"""Access shared storage from Python tasks, where the Hadoop FileSystem API is unavailable."""

import re
import sys
from urllib.parse import quote

from pyarrow import fs
from pyspark import cloudpickle

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Pickle by value so that executors need pyarrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    scheme, authority, path = re.fullmatch(r"(\w+):(?://([^/]*))?(/.*)", uri).groups("")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(path)}"
    )
