"""Fixtures of the text operators' tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
