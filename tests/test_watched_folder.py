"""Tests that the task count for a watched folder scales with data size rather than file count."""

from postsieve.streaming.cycles import watch_folder
from postsieve.streaming.deliveries import Schedule
from tests.helpers import write_file, urls, values


def test_many_small_files_are_listed_and_read_by_few_tasks(spark, store, tmp_path):
    data_dir = tmp_path / "data"
    n_files = 40 * spark.sparkContext.defaultParallelism
    for n in range(n_files):
        write_file(data_dir, f"raw/jobs_{n}.csv", f"job_url\nu{n}", modified=1)
    write_file(data_dir, "raw/old/jobs_0.csv", "job_url\nnested", modified=1)
    store.ledger.absorb(urls(spark, "u0"))

    query = watch_folder(str(data_dir), store, Schedule(str(tmp_path / "checkpoint")))
    query.awaitTermination()
    reported_urls = values(store.file_reports.read(), "job_url")
    assert sorted(reported_urls) == sorted(f"u{n}" for n in range(1, n_files))

    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    stages = (
        tracker.getStageInfo(stage_id)
        for job in jobs
        if job
        for stage_id in job.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) < n_files / 2
