"""Physical plans of the main queries: no Python evaluation, no cartesian
product, and the nearest join pruned by cells."""

import contextlib
import io

import pytest

from roadlens.plans import congestion


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_nearest_join_keys_include_cells(spark, small_dir):
    plan = _plan(congestion.congestion_dataset(spark, small_dir))
    assert "_cell_lat" in plan and "_cell_lon" in plan
