"""Serialization support for the few Python helpers that run on executors."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions with each task, so executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
