"""End-to-end request handling: check availability, process archive-only periods, and resolve the requests."""

from pyspark.sql import DataFrame

from triplake import storage
from triplake.operators import requests
from triplake.operators.requests import Inventory
from triplake.streaming.consumer import QueueConsumer


def serve_on_demand(
    requests_df: DataFrame,
    consumer: QueueConsumer,
    history: Inventory | None = None,
    retry_empty: bool = False,
) -> DataFrame:
    """Enqueue each missing period's source file once, drain the queue, and resolve requests from the updated lake.

    Runs a single pass without listing any zone: each distinct period needs two existence checks before and two
    after. A later call re-enqueues a period if its job failed or its output has since been lost.
    A file with no clean trips produces no output, so its requests stay ``processing_triggered``. It is
    reprocessed only if it is redelivered or ``retry_empty`` is set. See `triplake.jobs.serving` for ``history``.
    """
    lake = consumer.lake
    periods_df = storage.materialize(requests.aggregate_requests_by_period(requests_df))
    initial_inventory = lake.inventory(periods_df).after(history)
    missing_df = requests.find_missing_periods(periods_df, initial_inventory)
    consumer.queue.send(
        requests.build_archive_jobs(
            missing_df, lake.root, initial_inventory.generations, retry_empty
        )
    )
    consumer.drain()
    return requests.resolve_requests(
        requests_df, lake.inventory(periods_df).after(history)
    )
