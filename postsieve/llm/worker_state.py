"""Per-worker caches that persist across tasks.

Spark reuses Python workers, so a tokenizer need not be rebuilt for every task. Workers also outlive
operators, however, and would accumulate the lookup tables of every pipeline stage. Each worker
therefore caches state for one operator at a time, bounding its memory by the largest operator.
"""

import gc
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa

_cache_clear_callbacks: list[Callable[[], None]] = []
_operator: str | None = None


def worker_cache(maxsize: int) -> Callable[[Callable], Callable]:
    """Like `lru_cache`, but cleared when the worker switches to another operator."""

    def decorator(func: Callable) -> Callable:
        cached = lru_cache(maxsize)(func)
        _cache_clear_callbacks.append(cached.cache_clear)
        return cached

    return decorator


def activate_operator(operator: str) -> None:
    """Set the active operator at task start, clearing the worker's caches if it has changed."""
    global _operator
    if operator == _operator:
        return
    _operator = operator
    for clear_cache in _cache_clear_callbacks:
        clear_cache()
    # Encoders and their caches form reference cycles, so only garbage collection frees them.
    gc.collect()
    pa.default_memory_pool().release_unused()
