"""Job discovery for the data mart."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfmart import plans, sources, streaming


def _is_job(func: Callable) -> bool:
    """Check that `func` is public, returns a DataFrame and requires just `spark, source_dir`."""
    signature = inspect.signature(func)
    required_params = [
        name for name, p in signature.parameters.items() if p.default is p.empty
    ]
    return (
        not func.__name__.startswith("_")
        and required_params == ["spark", "source_dir"]
        and signature.return_annotation is DataFrame
    )


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    jobs = {}
    for package in (plans, sources, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            jobs |= {
                n: f for n, f in functions if f.__module__ == module.name and _is_job(f)
            }
    return jobs
