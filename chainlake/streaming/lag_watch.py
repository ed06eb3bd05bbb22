"""Monitor indexer lag in a separate stream that keeps running when the indexer stalls."""

import logging
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from threading import Event

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from chainlake.functions.times import utc_now
from chainlake.operators import rpc
from chainlake.operators.settings import IS_LAGGING
from chainlake.sources.layout import partition_by_time
from chainlake.sources.store import Store, Table, Transaction
from chainlake.sources.tables import stream_table
from chainlake.streaming.chain_state import update_chain_tips
from chainlake.streaming.runner import Polling, follow

log = logging.getLogger(__name__)

LAG_ALERTS = Table(
    "lag_alerts",
    "chain_id BIGINT, tip BIGINT, lag BIGINT, alerted_at TIMESTAMP_NTZ",
    split=partition_by_time("alerted_at", hours=1),
)


def get_alert_store(watched: Store) -> Store:
    """Return the alert store nested in the indexer's store. It is separate because a store allows only one writer."""
    return Store(watched.spark, f"{watched.root}/lag_watch")


@contextmanager
def watching_lag(
    watched: Store, data_dir: str, standing: Callable[[], DataFrame], polling: Polling
) -> Iterator[None]:
    """While the context is active, check each new tip against the `last_processed` and `safe_depth` from `standing`."""
    spark = watched.spark
    monitor_polling = replace(polling, stop=Event())
    tip_responses = stream_table(spark, data_dir, "rpc_responses").filter(
        f"rpc_method = '{rpc.GET_TIP}'"
    )
    tips = (
        rpc.call_outcomes(tip_responses)
        .filter("tip IS NOT NULL")
        .selectExpr("chain_id", "tip AS number")
    )
    feed = tips.unionByName(
        stream_table(spark, data_dir, "raw_blocks").select(*tips.columns)
    )
    follow_args = (
        feed,
        get_alert_store(watched),
        partial(_check_lag, standing=standing),
        LAG_ALERTS,
        monitor_polling,
    )
    with ThreadPoolExecutor(1) as pool:
        monitor_future = pool.submit(
            inheritable_thread_target(spark)(follow), *follow_args
        )
        try:
            yield
        finally:
            monitor_polling.stop.set()
    monitor_future.result()


def _check_lag(
    transaction: Transaction, heights: DataFrame, standing: Callable[[], DataFrame]
) -> None:
    updated_tips = update_chain_tips(transaction, heights).join(
        heights, "chain_id", "left_semi"
    )
    lagging_chains = (
        updated_tips.join(standing(), "chain_id")
        .selectExpr("*", "tip - last_processed AS lag")
        .filter(IS_LAGGING)
    )
    alerts = transaction.add(
        LAG_ALERTS,
        lagging_chains.select("chain_id", "tip", "lag", utc_now().alias("alerted_at")),
    )
    for alert in alerts.toLocalIterator():
        log.warning("ALERT on chain %d: lag of %d blocks", alert.chain_id, alert.lag)
