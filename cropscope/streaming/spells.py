"""Spells of demand in a stream of advice requests: unbroken runs of one state's requests.

Each state keeps its open spells and the ids of its latest requests.  Both are dropped once
the watermark shows that no request can reach them any more.  Every batch writes the spells
that it changed to a folder of its own, so a batch that is repeated after a failure
replaces what it wrote before.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: A request this long after the one before, or later, begins a new spell.
GAP_MICROS = 24 * 3600 * 1_000_000
#: Requests may arrive this much out of order.
LATENESS = "1 hour"

_CHANGED = "state string, first_at long, last_at long, n_requests long, total_area double"


def merge_spells(spells: list[list], gap: int = GAP_MICROS) -> list[list]:
    """Spells as [first, last, requests, area], in order, joined wherever less than the gap lies between."""
    merged: list[list] = []
    for first, last, count, area in sorted(spells, key=lambda spell: spell[:2]):
        if merged and first - merged[-1][1] < gap:
            open_spell = merged[-1]
            open_spell[1] = max(open_spell[1], last)
            open_spell[2] += count
            if area is not None:
                open_spell[3] = area + (open_spell[3] or 0.0)
        else:
            merged.append([first, last, count, area])
    return merged


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """One state's open spells after a batch; a spell of 0 requests has become part of an earlier one."""
    if state.hasTimedOut:
        state.remove()
        return
    spells, ids = json.loads(state.get[0]) if state.exists else ([], {})
    known = {spell[0] for spell in spells}
    for batch in batches:
        for request, at, area in zip(batch["request_id"].tolist(), batch["at"].tolist(), batch["area"].tolist()):
            if str(request) not in ids:
                ids[str(request)] = at
                spells.append([at, at, 1, None if area != area else area])
    spells = merge_spells(spells)
    gone = [[first, first, 0, None] for first in known - {spell[0] for spell in spells}]
    yield pd.DataFrame([[*key, *spell] for spell in spells + gone], columns=["state", "first_at", "last_at", "n_requests", "total_area"])

    watermark = state.getCurrentWatermarkMs() * 1000
    reachable = [spell for spell in spells if spell[1] + GAP_MICROS > watermark]
    if reachable:
        state.update((json.dumps([reachable, {request: at for request, at in ids.items() if at >= watermark}]),))
        state.setTimeoutTimestamp((reachable[-1][1] + GAP_MICROS) // 1000 + 1)
    elif state.exists:
        state.remove()


def changed_spells(requests: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """The spells that each batch of a stream of requests begins, extends or joins.

    Copies of a request count once.  Requests without a state or a time are left out.
    Requests older than the watermark are too late for their spell and are dropped.
    """
    timed = requests.withWatermark("requested_at", lateness).where("state is not null and requested_at is not null")
    timed = timed.select("state", "request_id", "requested_at", F.unix_micros("requested_at").alias("at"), "area")
    return timed.groupBy("state").applyInPandasWithState(
        _update, _CHANGED, "known string", "update", GroupStateTimeout.EventTimeTimeout
    )


def read_spells(spark: SparkSession, output: str) -> DataFrame:
    """All spells so far, open ones included: state, first_at, last_at, n_requests and total_area."""
    written = spark.read.schema(f"{_CHANGED}, batch long").parquet(output)
    latest = written.groupBy("state", "first_at").agg(F.max_by(F.struct("last_at", "n_requests", "total_area"), "batch").alias("spell"))
    return latest.where("spell.n_requests > 0").select(
        "state",
        F.timestamp_micros("first_at").alias("first_at"),
        F.timestamp_micros("spell.last_at").alias("last_at"),
        "spell.n_requests",
        "spell.total_area",
    )


def late_requests(query: StreamingQuery) -> int:
    """How many requests came too late for their spell, over the query's recent batches."""
    return sum(int(operator.numRowsDroppedByWatermark) for step in query.recentProgress for operator in step.stateOperators)
