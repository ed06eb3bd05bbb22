"""Job discovery. A job is a public function in `plans` or `streaming` that takes `spark` and `data_dir` first."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from chainlake import plans, streaming

Jobs = dict[str, Callable[..., DataFrame]]


def find_jobs() -> Jobs:
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= find_module_jobs(importlib.import_module(module_info.name))
    return jobs


def find_module_jobs(module: ModuleType) -> Jobs:
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        is_public_definition = (
            function.__module__ == module.__name__ and not name.startswith("_")
        )
        if is_public_definition and list(inspect.signature(function).parameters)[
            :2
        ] == ["spark", "data_dir"]:
            jobs[name] = function
    return jobs
