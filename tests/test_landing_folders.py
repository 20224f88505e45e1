"""File listing stays cheap regardless of the number of subfolders in a landing folder."""

from quayhouse.domain.posts import DECLARED_SCHEMA
from quayhouse.sources.json_files import stream_json_files
from quayhouse.sources.replay import land_files
from quayhouse.streaming.ingest import ingest_post_files
from quayhouse.streaming.runner import StreamRun
from tests.support import tuples


def test_subfolders_are_listed_with_one_task_per_core(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    tracker = spark.sparkContext.statusTracker()
    for i in range(cores + 50):
        (tmp_path / str(i)).mkdir()
        (tmp_path / str(i) / "posts.json").write_text("[]")

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        stream_json_files(spark, str(tmp_path), DECLARED_SCHEMA)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    spark._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("listing"))
    stages = [tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds]
    assert {stage.numTasks for stage in stages} == {cores}


def test_land_files_uses_one_folder_per_task_and_preserves_file_ids(
    spark, tmp_path, target
):
    cores = spark.sparkContext.defaultParallelism
    landing_dir = tmp_path / "landing"
    file_ids = [None, -3, 7, 7, *range(cores + 50)]
    files = [
        (file_id, f'{{"id": {post_id}}}') for post_id, file_id in enumerate(file_ids)
    ]
    files_df = spark.createDataFrame(files, "file_id bigint, text string")
    land_files(files_df, "file_id", "text", str(landing_dir))
    assert sum(path.is_dir() for path in landing_dir.rglob("*")) <= cores + 1

    table = ingest_post_files(
        spark, str(landing_dir), target, StreamRun(f"{tmp_path}/checkpoint")
    )
    assert tuples(table.read(), "id", "file_id") == list(enumerate(file_ids))
