"""Tests that jobs that number rows or materialize intermediate tables recover from shuffle loss."""

import pytest

from permitscape.jobs.extract import extract_sales
from permitscape.jobs.lots import nearest_vacant_lot
from permitscape.jobs.prepare import build_panel
from tests.faults import assert_recovers_from_shuffle_loss


@pytest.mark.parametrize("job", [build_panel, extract_sales, nearest_vacant_lot])
def test_job_output_is_unchanged_after_shuffle_loss(spark, source, job):
    assert_recovers_from_shuffle_loss(spark, lambda: job(spark, source))
