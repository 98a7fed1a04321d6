"""Corrected decisions, hold-out profit with its range, the audit and the yearly back-test."""

from dataclasses import replace
from math import log

import numpy as np
import pytest

from donorcast.config import DEFAULT_PARAMS
from donorcast.operators.scoring import odds_shift
from donorcast.plans import models

PARAMS = replace(DEFAULT_PARAMS, n_lambda=20)


def test_odds_before_and_after_oversampling(spark):
    before = spark.createDataFrame([(1,)] * 2 + [(0,)] * 8, "will_donate int")  # odds 1 : 4
    after = spark.createDataFrame([(1.0,)] * 4 + [(0.0,)] * 8, "will_donate double")  # odds 1 : 2
    assert odds_shift(before, after, "will_donate") == pytest.approx(-log(2))
    assert odds_shift(before.where("will_donate = 1"), after, "will_donate") == 0.0


def _decided(spark, gifts):
    """Made-up gifts in cents; the trained rule solicits every other contact."""
    return spark.createDataFrame([(g, k % 2, 0, 1) for k, g in enumerate(gifts)], "gift long, trained long, corrected long, everyone long")
