"""Every message of the topic is accounted for; training stops on a bad extract."""

from __future__ import annotations

import os

import pytest

from txnwatch.plans import history
from txnwatch.settings import DEFAULTS

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_training_stops_over_an_issue_limit(spark):
    with pytest.raises(ValueError, match="repeated_row"):
        history.train_model(spark, FOLDER, DEFAULTS.with_(issue_limits={"repeated_row": 0}))
