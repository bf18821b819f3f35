"""Streaming as-of join that matches each request to the next event for its key, as soon as the match is final.

Spark's stream-stream joins would match a request to every event in its time range and cannot select only the first.
Instead, requests are buffered in state, and an event-time timeout fires when the watermark passes their matching
event or their deadline.
"""

from collections.abc import Iterator
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def await_next_event(
    df: DataFrame,
    key: str,
    second: str,
    request_id: str,
    patience: int,
    num_buckets: int,
    num_salts: int = 4,
) -> DataFrame:
    """Return each request with `answered_at`: the next event time for its `key` within `patience` seconds, or null.

    `df` must have a watermark on `event_time`, and the `second` column holds that time in whole epoch seconds. Rows
    with a `request_id` are requests; the rest are events and are null in all other columns. Both are deduplicated.

    Keys are hashed into `num_buckets` groups, so one Python call handles many keys. Each key's requests are salted
    across `num_salts` groups, and its events (at most one per second) are replicated to all of them. Neither number
    may change during the lifetime of a checkpoint.
    """
    request_salt = F.array(F.pmod(F.hash(request_id), F.lit(num_salts)))
    salt = F.explode(
        F.when(F.isnull(request_id), F.lit(list(range(num_salts)))).otherwise(
            request_salt
        )
    )
    deduplicated = df.dropDuplicates([key, "event_time", request_id])
    salted = deduplicated.withColumn(
        "_lane", F.pmod(F.xxhash64(key), F.lit(num_buckets))
    ).withColumn("_salt", salt)
    return salted.groupBy("_lane", "_salt").applyInPandasWithState(
        partial(
            _resolve_pending_requests,
            key=key,
            second=second,
            request_id=request_id,
            patience=patience,
        ),
        outputStructType=df.drop("event_time")
        .withColumn("answered_at", F.lit(None).cast("long"))
        .schema,
        stateStructType="waiting binary",
        outputMode="append",
        timeoutConf=GroupStateTimeout.EventTimeTimeout,
    )


def _resolve_pending_requests(
    _group: tuple,
    batches: Iterator[pd.DataFrame],
    state: GroupState,
    key: str,
    second: str,
    request_id: str,
    patience: int,
) -> Iterator[pd.DataFrame]:
    parts = [
        batch.drop(columns=["event_time", "_lane", "_salt"])
        for batch in batches
        if len(batch)
    ]
    if state.exists:
        parts.append(pa.ipc.deserialize_pandas(state.get[0]))
    pdf = pd.concat(parts).sort_values(second, ignore_index=True)
    requests = pdf[pdf[request_id].notna()].reset_index(drop=True)
    events = pdf[pdf[request_id].isna()]

    candidates = events[[key, second]].assign(
        answered_at=events[second].astype("Int64")
    )
    matched = pd.merge_asof(
        requests,
        candidates,
        on=second,
        by=key,
        direction="forward",
        tolerance=patience,
        allow_exact_matches=False,
    )
    due_at = matched["answered_at"].fillna(matched[second] + patience)
    watermark = state.getCurrentWatermarkMs() // 1000
    is_final = (due_at <= watermark).to_numpy(bool)

    # Retain events newer than the watermark, since they may match a request that has not arrived yet.
    recent_events = events[events[second] > watermark]
    if timeouts := [*due_at[~is_final], *recent_events[second].tail(1)]:
        pending = pd.concat(
            [part for part in (requests[~is_final], recent_events) if len(part)]
        )
        state.update(
            (pa.ipc.serialize_pandas(pending, preserve_index=False).to_pybytes(),)
        )
        state.setTimeoutTimestamp(int(min(timeouts)) * 1000 - 1)
    else:
        state.remove()
    if is_final.any():
        yield matched[is_final]
