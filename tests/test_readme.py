"""Check that the model families listed in the README exist."""

import re
from pathlib import Path

from clickloom.model import FAMILIES

README = (Path(__file__).parents[1] / "README.md").read_text()


def test_listed_families_exist():
    table = README.partition("| Kind | Families |")[2].partition("\n\n")[0]
    assert set() < set(re.findall(r"`(\w+)`", table)) <= FAMILIES.keys()
