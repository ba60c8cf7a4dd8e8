"""State that one Python worker keeps between tasks."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable

_HOLDER = "marquee_corpus_worker"


def once_per_worker(key: tuple, make: Callable):
    """The value of ``make()``, made once in each worker process for each ``key``.

    The operators' modules travel with their tasks and are rebuilt for each one, so their own
    globals cannot hold a loaded vocabulary; a module registered at run time can.
    """
    holder = sys.modules.get(_HOLDER)
    if holder is None:
        holder = sys.modules[_HOLDER] = types.ModuleType(_HOLDER)
        holder.values = {}
    if key not in holder.values:
        holder.values[key] = make()
    return holder.values[key]
