"""Streaming upkeep of "latest row per key" tables.

The stream is reduced with a stateful aggregation of ``max``/``min`` over a struct that encodes
the ordering (see :func:`cliniflow.operators.latest.sort_key`). The aggregate keeps one value per
key in the state store, partitioned by key across the shuffle partitions, and it is commutative:
rows can arrive in any order or be replayed, and a late row with an older ordering value never
displaces a newer one. In update mode each micro-batch emits only the keys it changed, which a
``foreachBatch`` sink appends to a :class:`ChangeLog`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cliniflow.operators.latest import Order, sort_key
from cliniflow.streaming.changelog import ChangeLog


def latest_per_key(rows: DataFrame, keys: list[str], order: list[Order]) -> DataFrame:
    """Streaming (or batch) aggregate: per key, the first row in ``order``, all columns kept."""
    payload = [c for c in rows.columns if c not in keys]
    key, use_max = sort_key(rows, order)
    packed = F.struct(key.alias("k"), F.struct(*payload).alias("p"))
    agg = F.max(packed) if use_max else F.min(packed)
    return rows.groupBy(*keys).agg(agg.alias("_best")).select(
        *keys, *[F.col(f"_best.p.{c}").alias(c) for c in payload])


def start_upkeep(latest: DataFrame, log: ChangeLog, checkpoint: str,
                 transform: Callable[[DataFrame, int], DataFrame] | None = None,
                 available_now: bool = True, name: str | None = None,
                 compact_every: int = 100) -> StreamingQuery:
    """Run ``latest`` (an aggregated stream) into ``log``, checkpointed at ``checkpoint``.

    ``transform`` may turn each micro-batch of changed keys into the rows to log (for example by
    joining static tables). With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running until stopped. Restarting with the same checkpoint resumes after
    the last committed micro-batch. Every ``compact_every`` batches the log is snapshotted so that
    reading the table does not grow with the age of the stream.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch, batch_id) if transform is not None else batch
        log.append(rows, batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            log.compact()

    writer = (latest.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
