"""Tests for caching objects across tasks in a Python worker."""

import weakref

from tallydock.llm.workers import get_or_build_shared, working_on


def test_tasks_in_same_step_share_cached_object():
    with working_on("encoding"):
        cached = get_or_build_shared(set, "ab")
    with working_on("encoding"):
        assert get_or_build_shared(set, "ab") is cached
        assert get_or_build_shared(set, "c") == {"c"}


def test_cache_is_cleared_when_step_changes():
    with working_on("encoding"):
        cached_ref = weakref.ref(get_or_build_shared(set, "ab"))
    assert cached_ref() is not None
    with working_on("hashing"):
        assert cached_ref() is None
