"""Replay recorded feeds into inboxes to simulate arriving deliveries."""

from collections.abc import Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerdock.schemas import Entity
from ledgerdock.session import run_concurrently
from ledgerdock.sources import storage
from ledgerdock.sources.recordings import deliver_by_day


def replay(
    spark: SparkSession,
    feeds: Mapping[Entity, DataFrame],
    num_batches: int,
    as_csv: bool = False,
) -> Iterator[dict[Entity, str]]:
    """Move complete daily deliveries into the inboxes, oldest first, and yield the inbox paths after each batch.

    The inboxes are temporary folders that are deleted when the iteration ends.
    """
    with storage.temporary_folder(spark, "deliveries") as temp_dir:
        staging_dirs = {entity: f"{temp_dir}/held/{entity.name}" for entity in feeds}
        inboxes = {entity: f"{temp_dir}/inbox/{entity.name}" for entity in feeds}
        run_concurrently(
            spark,
            *(
                partial(deliver_by_day, feed, staging_dirs[entity], as_csv)
                for entity, feed in feeds.items()
            ),
        )
        for inbox in inboxes.values():
            storage.make_folder(spark, inbox)

        pending_days = {
            entity: set(storage.list_names(spark, staging_dirs[entity]))
            for entity in feeds
        }
        days = sorted(set().union(*pending_days.values()))
        days_per_batch = max(1, -(-len(days) // num_batches))
        for start in range(0, len(days), days_per_batch):
            for entity in feeds:
                for day in sorted(
                    pending_days[entity].intersection(
                        days[start : start + days_per_batch]
                    )
                ):
                    storage.move(
                        spark,
                        f"{staging_dirs[entity]}/{day}",
                        f"{inboxes[entity]}/{day}",
                    )
            yield inboxes
