"""Tests that the documentation stays in sync with the registered jobs."""

from __future__ import annotations

import re
from pathlib import Path

from stallworks.jobs import all_jobs

ROOT = Path(__file__).parents[1]


def test_guide_has_one_row_per_job():
    guide = (ROOT / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert sorted(re.findall(r"^\| `(\w+)` \|", guide, re.MULTILINE)) == list(
        all_jobs()
    )


def test_readme_lists_every_job():
    readme = (ROOT / "README.md").read_text(encoding="utf-8")
    assert [name for name in all_jobs() if f"`{name}`" not in readme] == []
