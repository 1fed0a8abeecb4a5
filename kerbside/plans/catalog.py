"""Registry of the predefined queries available from the command line."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from kerbside.plans import (
    classifiers,
    clusters,
    dictionaries,
    encoding,
    features,
    forests,
    kmeans,
    loading,
    streams,
)

_QUERY_MODULES = (
    loading,
    encoding,
    dictionaries,
    features,
    kmeans,
    clusters,
    classifiers,
    forests,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.getmodule(member) is module and not name.startswith("_")
    }
