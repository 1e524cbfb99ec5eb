"""Registry of named queries: the public functions of each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from shiftlake.attendance import queries as attendance
from shiftlake.audits import queries as audits
from shiftlake.learning import queries as learning
from shiftlake.models import queries as models
from shiftlake.plans import queries as plans
from shiftlake.quality import queries as quality
from shiftlake.service import queries as service
from shiftlake.workforce import queries as workforce

_BUILTIN_QUERY_MODULES = (
    models,
    plans,
    service,
    quality,
    audits,
    attendance,
    workforce,
    learning,
)


def named_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return query functions by name from the given modules, defaulting to the built-in ones.

    Each query takes a session and a data folder; some also take ``as_of`` or ``cutoff``.
    """
    return {
        name: member
        for module in modules or _BUILTIN_QUERY_MODULES
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }
