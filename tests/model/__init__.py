"""Brute-force Python reference implementations, one function per report and named after it."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from tests.corpus import Corpus
from tests.model import feed, network, store, streams

MODELS: dict[str, Callable[[Corpus], list[tuple]]] = {
    name: function
    for module in (feed, network, store, streams)
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
