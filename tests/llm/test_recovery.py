"""The operators that shuffle give the same rows when running tasks and shuffle files are lost, as with an executor."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

from shelflake.llm import queries
from tests.llm.corpora import sorted_rows

SHUFFLE_QUERIES = (
    queries.license_scan,
    queries.token_files,
    queries.source_mix,
    queries.near_duplicates,
    queries.exact_duplicates,
    queries.packed_sequences,
    queries.quality_scores,
)


@contextmanager
def losing_work(spark: SparkSession) -> Iterator[set[int]]:
    """As each stage starts, kill its tasks and forget all shuffle files. Yields the stages that were attempted again.

    A second attempt is left in peace, since Spark gives up on a stage that keeps failing.
    """
    tracker = spark.sparkContext.statusTracker()
    context = spark.sparkContext._jsc.sc()
    host = context.env().blockManager().blockManagerId().host()
    running = context.taskScheduler().taskIdToTaskSetManager()
    finished, struck, retried = Event(), set(), set()

    def lose() -> None:
        while not finished.wait(0.005):
            stages = list(
                filter(None, map(tracker.getStageInfo, tracker.getActiveStageIds()))
            )
            active = {stage.stageId for stage in stages}
            retried.update(stage.stageId for stage in stages if stage.currentAttemptId)
            if active - struck and not active & retried:
                struck.update(active)
                context.dagScheduler().workerRemoved(
                    "worker", host, "lost for the test"
                )
                for task in running.keySet().toArray():
                    context.killTaskAttempt(task, False, "lost for the test")

    with ThreadPoolExecutor(1) as pool:
        losing = pool.submit(lose)
        try:
            yield retried
        finally:
            finished.set()
        losing.result()


def test_results_survive_lost_work(spark, given):
    def results() -> dict[str, list[tuple]]:
        return {
            query.__name__: sorted_rows(query(spark, str(given)).collect())
            for query in SHUFFLE_QUERIES
        }

    undisturbed = results()
    with losing_work(spark) as retried:
        assert results() == undisturbed
    assert retried
