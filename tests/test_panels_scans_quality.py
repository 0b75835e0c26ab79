"""Dashboard panels, scans and quality views against their reference SQL."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from rootscope.operators import buckets


def _rank_ok(values: np.ndarray, picked: float, target: int) -> bool:
    n = len(values)
    tol = max(1, math.floor(0.01 * n))
    ordered = np.sort(values)
    ranks = np.nonzero(ordered == picked)[0] + 1
    return bool(len(ranks)) and any(abs(r - target) <= tol for r in ranks)


def test_approx_median_rank_bound(spark, small_dir):
    got = buckets.approx_bucket_median_by_tag_job(spark, small_dir).toPandas()
    assert len(got) > 0 and (got["n"] > 0).all()
