"""Distributed earliest-deadline-first Pfair scheduling (Baruah et al., 1996).

Turn j (a Pfair subtask, indexed from 0) of a source with share w is released at slot floor(j / w)
and due before slot ceil((j + 1) / w). Each slot is assigned the released turn with the earliest
deadline. After any number of slots, every source is less than one turn away from its target.

The timeline is partitioned into frames, and each task reconstructs its frame's initial state
without replaying earlier frames. The backlog (released turns minus elapsed slots) depends only on
the shares. If it has grown by k since an earlier time, at least k pending turns were released
since then. Subject to those constraints, the pending turns are those with the latest deadlines.

Sources of equal weight have equal releases and deadlines, and are scheduled together as a tier.
All arithmetic uses arbitrary-precision integers, so shares are never rounded.
"""

import heapq
import math
from collections.abc import Iterator, Mapping
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.support.tables import Workspace
from zonecast.llm.support.tasks import map_partitions

# Slots per frame, raised to the number of tiers if that is larger.
FRAME_SLOTS = 1 << 18

_TURN = "weight double, rank long, turn long, release long, deadline long, slot long"
_NEVER = (1 << 63) - 1


class Schedule:
    """A schedule of the first `slots` slots. `tiers` maps each positive weight to its source count.

    Deadline ties are broken by higher weight, then by lower `rank` (1-based) within a tier.
    """

    def __init__(self, tiers: Mapping[float, int], slots: int):
        self._weights = sorted(tiers, reverse=True)
        self._sizes = [tiers[weight] for weight in self._weights]
        exact_weights = [Fraction(repr(weight)) for weight in self._weights]
        common_denominator = math.lcm(*(weight.denominator for weight in exact_weights))
        self._shares = [int(weight * common_denominator) for weight in exact_weights]
        self._period = sum(
            share * size for share, size in zip(self._shares, self._sizes)
        )
        self._slots = slots if tiers else 0
        self._length = max(FRAME_SLOTS, len(tiers))
        self.total_weight = self._period / common_denominator
        self.frames = -(-self._slots // self._length)

    def table(self, workspace: Workspace) -> DataFrame:
        """Return one row per `slot`: source `weight` and `rank`, `turn`, `release` and `deadline`."""

        def summarise_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for frame in (
                frame for batch in batches for frame in batch["id"].to_pylist()
            ):
                min_backlog, open_turns = self.survey(frame)
                yield [[frame], [min_backlog], [open_turns]]

        def schedule_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch in batches:
                for frame, tier_minima in zip(*batch.columns):
                    yield list(
                        zip(
                            *self.walk(
                                frame.as_py(),
                                dict(tier_minima.as_py() or ()),
                                frame_minima,
                            )
                        )
                    )

        frames_df = workspace.spark.range(
            self.frames, numPartitions=max(self.frames, 1)
        )
        summary_schema = "frame long, least long, open array<struct<tier: int, low: long, last: long>>"
        summary_df = workspace.store(
            map_partitions(frames_df, summarise_frames, summary_schema)
        )
        frame_minima = np.array(
            [
                minimum
                for _, minimum in sorted(summary_df.select("frame", "least").collect())
            ]
        )
        target_frame = F.explode(F.sequence(F.col("frame") + 1, "last")).alias("id")
        carryover_df = summary_df.select("frame", F.inline("open")).select(
            target_frame, "tier", "low"
        )
        minima_by_tier = F.map_from_entries(F.collect_list(F.struct("tier", "low")))
        tier_minima_df = carryover_df.groupBy("id").agg(minima_by_tier)
        initial_state_df = frames_df.join(tier_minima_df, "id", "left").repartition(
            max(self.frames, 1), "id"
        )
        return map_partitions(initial_state_df, schedule_frames, _TURN)

    def survey(self, frame: int) -> tuple[int, list[tuple[int, int, int]]]:
        """Return a frame's minimum backlog and the turns released in it that may carry over.

        Each turn is a tuple of (tier, minimum backlog in the frame after its release, last frame).
        """
        start, end = self._bounds(frame)
        deltas = [-1] * (end - start)
        backlog = -start
        open_turns = []
        for tier, size in enumerate(self._sizes):
            turns = range(self._released(tier, start), self._released(tier, end))
            backlog += size * turns.start
            for turn in turns:
                deltas[self._release(tier, turn) - start] += size
            if (
                turns
                and (deadline := min(self._deadline(tier, turns[-1]), self._slots))
                > end
            ):
                open_turns.append(
                    (
                        tier,
                        self._release(tier, turns[-1]),
                        (deadline - 1) // self._length,
                    )
                )
        suffix_minima = np.minimum.accumulate((backlog + np.cumsum(deltas))[::-1])[
            ::-1
        ].tolist()
        return suffix_minima[0], [
            (tier, suffix_minima[release - start], last)
            for tier, release, last in open_turns
        ]

    def walk(
        self, frame: int, tier_minima: Mapping[int, int], frame_minima: np.ndarray
    ) -> Iterator[tuple]:
        """Yield a frame's rows, given the backlog minima per carried-over tier and per frame."""
        start, end = self._bounds(frame)
        ready_queue = self._waiting(frame, tier_minima, frame_minima)
        next_turns = (
            (tier, self._released(tier, start)) for tier in range(len(self._sizes))
        )
        release_queue = sorted(
            (self._release(tier, turn), tier, turn) for tier, turn in next_turns
        )
        for slot in range(start, end):
            while release_queue[0][0] <= slot:
                _, tier, turn = release_queue[0]
                heapq.heapreplace(
                    release_queue, (self._release(tier, turn + 1), tier, turn + 1)
                )
                heapq.heappush(ready_queue, (self._deadline(tier, turn), tier, turn, 1))
            deadline, tier, turn, rank = heapq.heappop(ready_queue)
            if rank < self._sizes[tier]:
                heapq.heappush(ready_queue, (deadline, tier, turn, rank + 1))
            window = self._release(tier, turn), min(deadline, _NEVER)
            yield self._weights[tier], rank, turn, *window, slot

    def _waiting(
        self, frame: int, tier_minima: Mapping[int, int], frame_minima: np.ndarray
    ) -> list[tuple]:
        """Rebuild the heap of turns pending at a frame's start, each with its first pending rank."""
        start, _ = self._bounds(frame)
        released = [self._released(tier, start) for tier in range(len(self._sizes))]
        backlog = (
            sum(count * size for count, size in zip(released, self._sizes)) - start
        )
        suffix_minima = [
            *np.minimum.accumulate(frame_minima[:frame][::-1])[::-1].tolist(),
            backlog,
        ]
        release_slots = {
            tier: self._release(tier, released[tier] - 1) for tier in tier_minima
        }
        newest_first = sorted(release_slots, key=release_slots.get, reverse=True)
        min_backlogs = [
            min(tier_minima[t], suffix_minima[release_slots[t] // self._length + 1])
            for t in newest_first
        ]

        deadline_heap = []
        counts = dict.fromkeys(tier_minima, 0)
        total_pending = 0
        for tier, min_backlog in zip(newest_first, [*min_backlogs[1:], 0]):
            heapq.heappush(
                deadline_heap, (-self._deadline(tier, released[tier] - 1), -tier)
            )
            while total_pending < backlog - min_backlog:
                latest_tier = -deadline_heap[0][1]
                increment = min(
                    backlog - min_backlog - total_pending,
                    self._sizes[latest_tier] - counts[latest_tier],
                )
                counts[latest_tier], total_pending = (
                    counts[latest_tier] + increment,
                    total_pending + increment,
                )
                if counts[latest_tier] == self._sizes[latest_tier]:
                    heapq.heappop(deadline_heap)
        turns = (
            (t, released[t] - 1, self._sizes[t] - n + 1) for t, n in counts.items() if n
        )
        return sorted(
            (self._deadline(tier, turn), tier, turn, rank) for tier, turn, rank in turns
        )

    def _bounds(self, frame: int) -> tuple[int, int]:
        return frame * self._length, min((frame + 1) * self._length, self._slots)

    def _released(self, tier: int, slot: int) -> int:
        """Return the number of turns released per source in `tier` before `slot`."""
        return -(-slot * self._shares[tier] // self._period)

    def _release(self, tier: int, turn: int) -> int:
        return turn * self._period // self._shares[tier]

    def _deadline(self, tier: int, turn: int) -> int:
        return -(-(turn + 1) * self._period // self._shares[tier])
