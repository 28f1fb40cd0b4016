"""Workers hand memory back when a task ends."""

from __future__ import annotations

import re
from pathlib import Path

from basketry.llm.memory import frees_memory


def held_mb() -> float:
    return int(re.search(r"\nPss_Anon:\s+(\d+)", Path("/proc/self/smaps_rollup").read_text())[1]) / 1024


def test_free_memory_is_handed_back():
    last = []

    def task(frames):
        for frame in frames:
            many = [b"x" * 100_000 for _ in range(frame)]
            last.append(b"x" * 100_000)  # lies behind the others, so their room does not shrink by itself
            yield len(many)

    before = held_mb()
    assert list(frees_memory(task)(iter([2000]))) == [2000]
    assert held_mb() - before < 60
