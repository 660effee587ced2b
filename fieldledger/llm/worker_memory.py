"""What a Python worker keeps from one task to the next."""

from __future__ import annotations

import functools
from collections.abc import Callable

import pyarrow as pa


# Longer words and stretches of text are handled anew each time, so that a memory with room for so many
# entries is bounded in bytes as well, also in scripts without spaces.
LONGEST_REMEMBERED = 64


def release_buffers() -> None:
    """Give the memory of freed Arrow batches back to the system."""
    pa.default_memory_pool().release_unused()


@functools.lru_cache(maxsize=1)
def remembered(make: Callable, *args):
    """``make(*args)``, made once and kept until another one is asked for.

    A worker serves the steps of a pipeline in turn. Keeping only the newest memory stops it from
    holding those of all earlier steps.
    """
    release_buffers()
    return make(*args)
