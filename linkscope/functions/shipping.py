"""Shipping worker-side Python code with the plan.

Python workers on executors need not have linkscope installed: modules that
define functions run inside tasks register themselves here, and cloudpickle
then sends their code by value with each UDF instead of by import path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
