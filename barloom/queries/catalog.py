"""Catalog of all predefined queries, keyed by name."""

import inspect

from barloom.queries import bars, evaluation, features, ingest, models, signals, streams

QUERIES = {
    name: function
    for module in (ingest, bars, features, models, evaluation, signals, streams)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
