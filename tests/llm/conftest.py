"""Fixtures for the training-data tests."""

import pytest

from cartflow.operators.lookup import BROADCAST_SETTING
from cartflow.operators.skew import HOT_KEY_SETTING


@pytest.fixture(params=["as small tables", "as large tables"])
def either_plan(request, configure) -> None:
    """Run a test twice: with broadcast joins, and with the shuffle joins and skew handling used for large tables."""
    if request.param == "as large tables":
        configure(BROADCAST_SETTING, 0)
        configure(HOT_KEY_SETTING, 20)
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
