"""Values that stay in a Python worker from one task to the next."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Hashable
from typing import Any

STORE = "coldtrace_worker_values"


def kept_in_worker(key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` built for ``key`` earlier in this worker, or else a new one.

    Code that is shipped by value gets fresh module globals in every task, so the values hang on
    a module of their own. Only keep what is bounded and the same for every task.
    """
    kept = vars(sys.modules.setdefault(STORE, types.ModuleType(STORE))).setdefault("values", {})
    if key not in kept:
        kept[key] = make()
    return kept[key]
