"""Point-in-time views against brute-force recomputation on collected rows."""

from __future__ import annotations

import math
import os

from barlake import jobs
from barlake.schemas import GOLD_COLUMNS

CUTOFF = "2025-12-01 00:00:00"


def test_as_of_after_last_fetch_equals_current(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    late = "2030-01-01 00:00:00"

    def norm(df):
        return sorted(tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)
                      for r in df.collect())
    assert norm(jobs.bars_as_of(spark, folder, late)) == norm(jobs.bar_merge(spark, folder))
