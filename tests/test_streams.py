"""Streaming and day-by-day jobs end in the same state as one batch over all input."""

import pytest

from tallyho.plans import change_reports, click_reports, store_reports, stream_reports

from compare import rows_of_spark
from conftest import tables_dir

PAIRS = [
    (stream_reports.stream_replica, change_reports.replicate_tables),
    (stream_reports.replica_incremental, change_reports.replicate_tables),
    (stream_reports.stream_capture_binlog, change_reports.capture_binlog),
    (stream_reports.tap_changes, change_reports.decode_changes),
    (stream_reports.stream_hot_channels, click_reports.hot_channels),
    (store_reports.visitor_profiles_incremental, click_reports.visitor_profiles),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,batch", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_ends_in_batch_state(spark, job, batch, scale):
    folder = tables_dir(scale)
    got = job(spark, folder)
    expected = batch(spark, folder)
    assert got.columns == expected.columns
    assert rows_of_spark(got) == rows_of_spark(expected)
