"""Tests that the documentation covers every query, command and listing field."""

from pathlib import Path

import pytest

from doorstep.commands import COMMANDS
from doorstep.plans.catalogue import QUERIES
from doorstep.schema import FIELDS

DOCS = Path(__file__).resolve().parents[1] / "docs"
TOPICS = {
    "queries.md": QUERIES,
    "operations.md": COMMANDS,
    "data.md": [field.json_path for field in FIELDS],
}


@pytest.mark.parametrize("page", TOPICS)
def test_all_topics_are_documented(page):
    text = (DOCS / page).read_text(encoding="utf-8")
    assert [name for name in TOPICS[page] if f"`{name}`" not in text] == []
