"""Helpers for the corpus operators' tests."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def prose():
    """Made-up texts: ``prose(seed, n)`` gives n words without meaning."""

    def make(seed: int, n: int) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(2, 9))) for _ in range(n))

    return make
