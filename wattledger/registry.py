"""Registry of all warehouse queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from wattledger.ingest import queries as ingest
from wattledger.learning import queries as learning
from wattledger.plans.aliases import queries as aliases
from wattledger.plans.benchmark import queries as benchmark
from wattledger.plans.energy import queries as energy
from wattledger.plans.linking import queries as linking
from wattledger.plans.usage import queries as usage
from wattledger.streaming import queries as streaming


def discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = discover_queries(
    linking, usage, aliases, benchmark, energy, ingest, streaming, learning
)
