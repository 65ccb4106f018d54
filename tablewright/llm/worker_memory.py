"""Stage-scoped cache for objects that a Python worker reuses across tasks.

Spark reuses its workers for the whole application. Without eviction, objects cached by one stage
would add to the peak memory of every later stage.
"""

import gc
from collections.abc import Callable, Hashable
from typing import TypeVar

import pyarrow as pa
from pyspark import TaskContext

Kept = TypeVar("Kept")

# Holds at most one entry: the ID of this worker's most recent stage and its cached objects.
_stage_caches: dict[int, dict] = {}


def activate_stage_cache() -> dict:
    """Return the current stage's cache, releasing any memory held for other stages."""
    stage_id = TaskContext.get().stageId()
    if stage_id not in _stage_caches:
        _stage_caches.clear()
        gc.collect()
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
    return _stage_caches.setdefault(stage_id, {})


def get_or_create_for_stage(factory: Callable[..., Kept], *args: Hashable) -> Kept:
    """Return ``factory(*args)``, cached across this worker's consecutive tasks in one stage."""
    cache = activate_stage_cache()
    key = (factory, *args)
    if key not in cache:
        cache[key] = factory(*args)
    return cache[key]
