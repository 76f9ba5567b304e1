"""Fault injection that simulates executor loss by dropping shuffle output while a job runs."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait

from pyspark.sql.functions import col


def assert_recovers_from_shuffle_loss(spark, job):
    """Assert that ``job()`` returns the same rows when all shuffle output is lost during each Spark job."""
    expected = _rows(job())
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    executor_id = spark.sparkContext._jsc.sc().env().executorId()
    faulted_job_ids = set()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(lambda: _rows(job()))
        while not wait([future], 0.001).done:
            active_job_ids = set(status_tracker.getActiveJobsIds())
            # Spark aborts a stage after four failed attempts, so inject at most one fault per job.
            if active_job_ids and active_job_ids.isdisjoint(faulted_job_ids):
                map_output_tracker.removeOutputsOnExecutor(executor_id)
                faulted_job_ids |= active_job_ids
    assert future.result() == expected != Counter()
    jobs = filter(None, map(status_tracker.getJobInfo, faulted_job_ids))
    stages = filter(
        None,
        (
            status_tracker.getStageInfo(stage_id)
            for job_info in jobs
            for stage_id in job_info.stageIds
        ),
    )
    assert any(
        stage.currentAttemptId > 0 for stage in stages
    ), "no stage had to be repeated"


def _rows(df):
    """Collect rows as a multiset, casting doubles to float because summation order can vary."""
    float_casts = {
        name: col(name).cast("float") for name, dtype in df.dtypes if dtype == "double"
    }
    return Counter(map(repr, df.withColumns(float_casts).collect()))
