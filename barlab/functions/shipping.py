"""Ship library code that runs inside Python tasks along with the task.

Functions passed to ``applyInPandas`` are pickled on the driver; a module
registered here is pickled by value, so executors need only NumPy, pandas and
PySpark rather than an installed copy of this library.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
