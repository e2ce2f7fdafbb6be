"""Query registry. Each query takes a session and a recordings directory and returns a DataFrame.

Any public function with that signature in a module of `tidemark.plans` is registered by name.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from tidemark import plans


def _queries() -> Iterator[tuple[str, Callable[..., DataFrame]]]:
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(function)
            if (
                function.__module__ == module.__name__
                and not name.startswith("_")
                and list(signature.parameters)[:2] == ["spark", "data_dir"]
                and signature.return_annotation is DataFrame
            ):
                yield name, function


BY_NAME = dict(sorted(_queries()))


def __getattr__(name: str) -> Callable[..., DataFrame]:
    if name not in BY_NAME:
        raise AttributeError(f"there is no query called {name}")
    return BY_NAME[name]


def __dir__() -> list[str]:
    return ["BY_NAME", *BY_NAME]
