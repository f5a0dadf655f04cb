"""Memory management for Python worker processes, which Spark reuses across tasks and jobs.

A worker's memory counts against its executor even while the worker is idle. Objects are therefore
cached only across consecutive tasks of one step, and memory freed by a task is returned to the OS.
"""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa

Shared = TypeVar("Shared")

# Among common C libraries, only glibc retains freed pages until they are explicitly released.
_GLIBC = ctypes.CDLL(None) if platform.libc_ver()[0] == "glibc" else None

_step: str | None = None
_step_cache: dict[tuple, Any] = {}


@contextmanager
def working_on(step: str) -> Iterator[None]:
    """Scope a task to ``step``, first evicting any objects cached by a different step."""
    global _step
    if step != _step:
        _step = step
        _step_cache.clear()
    try:
        yield
    finally:
        release_freed_memory()


def get_or_build_shared(factory: Callable[..., Shared], *args: object) -> Shared:
    """Return ``factory(*args)``, cached until this worker starts a different step."""
    key = factory, *args
    if key not in _step_cache:
        _step_cache[key] = factory(*args)
        release_freed_memory()
    return _step_cache[key]


def release_freed_memory() -> None:
    """Release unused pages from the Arrow and NumPy allocators back to the OS."""
    pa.default_memory_pool().release_unused()
    if _GLIBC:
        _GLIBC.malloc_trim(0)
