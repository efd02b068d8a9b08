"""Registry of built-in jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from reelmill.queries import (
    catalog,
    comparison,
    estimates,
    films,
    linking,
    pages,
    predictions,
    profiles,
    ratings,
    stored,
    text_values,
    user_rules,
)

TOPICS = (
    pages,
    text_values,
    catalog,
    user_rules,
    comparison,
    films,
    ratings,
    profiles,
    estimates,
    stored,
    linking,
    predictions,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in TOPICS
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__
    and not name.startswith("_")
    and "data_dir" in inspect.signature(job).parameters
}
