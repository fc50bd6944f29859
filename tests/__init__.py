"""Test suite for tableshift."""

import pytest

pytest.register_assert_rewrite("tests.support")
