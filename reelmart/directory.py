"""Every query of the library by name: a function of a session and a folder of raw inputs."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

import reelmart.analytics.queries
import reelmart.models.queries
import reelmart.networks.queries
import reelmart.plans.queries
import reelmart.plans.step_queries
import reelmart.quality.queries
import reelmart.sources.queries
import reelmart.streaming.queries

Query = Callable[..., DataFrame]

_MODULES = {
    "warehouse": reelmart.plans.queries,
    "loading": reelmart.sources.queries,
    "quality": reelmart.quality.queries,
    "analytics": reelmart.analytics.queries,
    "networks": reelmart.networks.queries,
    "models": reelmart.models.queries,
    "streaming": reelmart.streaming.queries,
    "single steps": reelmart.plans.step_queries,
}

TOPICS: dict[str, dict[str, Query]] = {
    topic: {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }
    for topic, module in _MODULES.items()
}

QUERIES: dict[str, Query] = {
    name: query for queries in TOPICS.values() for name, query in queries.items()
}
