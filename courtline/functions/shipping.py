"""Python code that runs inside tasks (pandas functions) must reach the executors. Registering its module for
pickling by value ships the functions with the job, so executors need no installed copy of this package."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_jobs(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
