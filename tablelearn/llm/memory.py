"""Memory of Python workers, which live on from stage to stage.

A worker may keep something large between its tasks, such as the words that a
tokenizer has met.  When it turns to another kind of work, that is dropped and freed
memory goes back to the system, so the needs of different operators don't add up.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable
from typing import Any

import pyarrow as pa

_kept: dict[Hashable, Any] = {}


def release() -> None:
    """Drop what this worker keeps and return freed memory."""
    _kept.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def kept(key: Hashable, make: Callable[[], Any]) -> Any:
    """What this worker keeps under ``key``; nothing else is kept beside it."""
    if key not in _kept:
        release()
        _kept[key] = make()
    return _kept[key]
