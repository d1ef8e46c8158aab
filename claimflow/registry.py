"""Registry of named queries, built from the public functions of each package's `queries` module."""

from __future__ import annotations

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from claimflow.analytics import queries as analytics
from claimflow.bronze import queries as bronze
from claimflow.clinical import queries as clinical
from claimflow.erasure import queries as erasure
from claimflow.gold import queries as gold
from claimflow.models import queries as models
from claimflow.network import queries as network
from claimflow.plans import queries as plans
from claimflow.quality import queries as quality
from claimflow.silver import queries as silver
from claimflow.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        bronze,
        clinical,
        silver,
        gold,
        quality,
        erasure,
        plans,
        streaming,
        analytics,
        network,
        models,
    )
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
