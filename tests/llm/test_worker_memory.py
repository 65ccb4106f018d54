"""Tests for the stage-scoped object cache in Python workers."""

import weakref
from types import SimpleNamespace

from pyspark import TaskContext

from tablewright.llm.worker_memory import activate_stage_cache, get_or_create_for_stage


class Cyclic:
    def __init__(self, name: str):
        self.name, self.itself = name, self


def test_cached_object_is_reused_within_stage_and_freed_on_next_stage(monkeypatch):
    task_context = SimpleNamespace(stageId=lambda: 1)
    monkeypatch.setattr(TaskContext, "get", lambda: task_context)
    cached_ref = weakref.ref(get_or_create_for_stage(Cyclic, "a"))
    activate_stage_cache()
    assert get_or_create_for_stage(Cyclic, "a") is cached_ref()
    assert get_or_create_for_stage(Cyclic, "b").name == "b"

    task_context.stageId = lambda: 2
    activate_stage_cache()
    assert cached_ref() is None
