"""Fault injection helpers that simulate interrupted runs and executor loss."""

import threading
from contextlib import contextmanager, suppress
from pathlib import Path

from py4j.protocol import Py4JJavaError


def simulate_incomplete_write(table_path):
    """Delete the _SUCCESS marker from a table's latest write to simulate a failure just before completion."""
    (max(Path(table_path).iterdir()) / "_SUCCESS").unlink()


def simulate_uncommitted_batch(output_dir):
    """Delete the latest commit from a stream's checkpoint to simulate a failure before the micro-batch commits."""
    (commits_dir,) = Path(output_dir).glob("_checkpoints/*/commits")
    latest_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(latest_batch_id)).unlink()
    (commits_dir / f".{latest_batch_id}.crc").unlink(missing_ok=True)


@contextmanager
def losing_shuffle_output(spark):
    """Simulate executor loss by unregistering one map output from each new shuffle, once per active stage.

    Yields the set of stage IDs for which a fault was injected.
    """
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()

    def get_shuffle_ids():
        return {
            int(shuffle_id)
            for shuffle_id in map_output_tracker.shuffleStatuses()
            .keys()
            .mkString(" ")
            .split()
        }

    def inject_faults():
        while not stop_event.wait(0.01):
            for stage in filter(
                None,
                map(
                    status_tracker.getStageInfo,
                    set(status_tracker.getActiveStageIds()) - affected_stages,
                ),
            ):
                if stage.numCompletedTasks:
                    affected_stages.add(stage.stageId)
                    for shuffle_id in get_shuffle_ids() - existing_shuffle_ids:
                        with suppress(Py4JJavaError):
                            map_output_tracker.unregisterMapOutput(
                                shuffle_id, 0, block_manager_id
                            )

    existing_shuffle_ids = get_shuffle_ids()
    affected_stages = set()
    stop_event = threading.Event()
    injector_thread = threading.Thread(target=inject_faults)
    injector_thread.start()
    try:
        yield affected_stages
    finally:
        stop_event.set()
        injector_thread.join()
