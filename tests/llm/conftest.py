"""Puts the repository's top folder and this one on the path, and names a larger folder of tables."""

from __future__ import annotations

import os
import sys

import pytest

HERE = os.path.dirname(os.path.abspath(__file__))
sys.path[:0] = [HERE, os.path.dirname(os.path.dirname(HERE))]


@pytest.fixture(scope="session")
def sf1(sf01) -> str:
    return os.path.join(os.path.dirname(sf01), "sf0.1")
