"""The session of the other tests, in a folder of its own."""

from tests.conftest import spark  # the fixture

__all__ = ["spark"]
