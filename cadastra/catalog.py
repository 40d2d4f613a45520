"""Lookup of jobs by name, for the command line and tests."""

from __future__ import annotations

import importlib
from collections.abc import Callable

JOB_MODULES = (
    "cadastra.plans.layers",
    "cadastra.plans.enrich",
    "cadastra.plans.features",
    "cadastra.plans.labels",
    "cadastra.plans.neighbours",
    "cadastra.plans.enriched",
    "cadastra.plans.modeling",
    "cadastra.plans.scoring",
    "cadastra.sources.triples",
    "cadastra.streaming.jobs",
)


def job(name: str) -> Callable:
    """The job function called ``name``."""
    for module in JOB_MODULES:
        fn = getattr(importlib.import_module(module), name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
