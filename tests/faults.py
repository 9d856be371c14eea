"""Fault injection that simulates executor loss in a local Spark session."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event


@contextmanager
def losing_map_outputs(spark) -> Iterator[set[int]]:
    """Remove the first map task's output from each new shuffle, once per shuffle.

    A downstream stage that needs the output forces that task to rerun, while the other map outputs are reused.
    Yields the IDs of the shuffles for which recomputation was observed.
    """
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    shuffle_statuses = spark_env.mapOutputTracker().shuffleStatuses()
    block_manager_id = spark_env.blockManager().blockManagerId()
    stop_event, recomputed_ids = Event(), set()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, shuffle_statuses.keys().mkString(" ").split()))

    def remove_map_outputs(ignored_ids: set[int]) -> None:
        seen_ids, lost_ids = set(), set()
        while not stop_event.wait(0.005):
            for shuffle_id in get_shuffle_ids() - ignored_ids - recomputed_ids:
                if (
                    status := shuffle_statuses.get(shuffle_id)
                ).isEmpty() or status.get().findMissingPartitions().nonEmpty():
                    continue
                if shuffle_id in lost_ids:
                    recomputed_ids.add(shuffle_id)
                # Wait one poll before removing an output, so the scheduler has marked its stage as finished.
                elif shuffle_id in seen_ids:
                    status.get().removeMapOutput(0, block_manager_id)
                    (
                        lost_ids
                        if status.get().findMissingPartitions().nonEmpty()
                        else ignored_ids
                    ).add(shuffle_id)
                seen_ids.add(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(remove_map_outputs, get_shuffle_ids())
        try:
            yield recomputed_ids
        finally:
            stop_event.set()
    future.result()
