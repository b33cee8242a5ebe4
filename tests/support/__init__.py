"""Test helpers: synthetic inputs, brute-force reference implementations and assertions."""

import pytest

pytest.register_assert_rewrite("tests.support.checks")
