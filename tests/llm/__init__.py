"""Tests for the corpus operators, using reference implementations, round trips and holdout data."""

import pytest

pytest.register_assert_rewrite("tests.llm.corpora")
