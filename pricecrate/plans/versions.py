"""Match each capture to the selector versions that were valid at capture time.

A site's versions may overlap, so their boundaries are used to split time into disjoint intervals, each with the
versions valid throughout it. The interval join then matches a page at most once and never duplicates its HTML.
"""

from collections.abc import Collection, Iterator, Mapping, Sequence
from datetime import UTC, datetime
from functools import reduce
from hashlib import sha256
from itertools import pairwise
from operator import or_
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecrate.functions.times import to_micros
from pricecrate.markup import Spec

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_UNBOUNDED_PERIOD = (-(2**63), 2**63 - 1)


class VersionedSpec(NamedTuple):
    """A spec with its version number and validity period."""

    spec: Spec
    number: int = 1
    valid_from: datetime | None = None
    valid_to: datetime | None = None

    def period(self) -> tuple[int, int]:
        """Return the start and end of the validity period in epoch microseconds."""
        bounds = zip((self.valid_from, self.valid_to), _UNBOUNDED_PERIOD, strict=True)
        return tuple(
            to_micros(bound - _EPOCH) if bound else unbounded
            for bound, unbounded in bounds
        )


# Maps (site, capture kind) to either a single spec that is always valid or a list of versions.
type Layouts = Mapping[tuple[str, str], Spec | list[VersionedSpec]]


class LayoutInterval(NamedTuple):
    """A time interval in epoch microseconds for one site and capture kind, with a hash of the specs that apply."""

    site: str
    kind: str
    start: int
    end: int
    digest: str = ""


def with_layouts(
    captures: DataFrame, layouts: Layouts
) -> tuple[DataFrame, dict[str, dict[int, Spec]]]:
    """Add each capture's ``layout`` name (null if no version was valid) and return each layout's specs by version."""
    intervals = [
        ("/".join(key), *interval)
        for key, layout in layouts.items()
        for interval in _iter_version_intervals(layout)
    ]
    page_type = F.concat_ws("/", "site", "kind")
    if all((start, end) == _UNBOUNDED_PERIOD for _, start, end, _ in intervals):
        return captures.withColumn("layout", page_type), {
            page: specs for page, _, _, specs in intervals
        }

    # The interval table has at most two rows per version, so it is always small enough to broadcast.
    rows = [
        dict(_page=page, _from=start, _to=end, layout=f"{page}/{start}")
        for page, start, end, _ in intervals
    ]
    intervals_df = captures.sparkSession.createDataFrame(pa.Table.from_pylist(rows))
    captured_micros = F.unix_micros("captured_at")
    join_condition = (
        (page_type == intervals_df["_page"])
        & (intervals_df["_from"] <= captured_micros)
        & (captured_micros < intervals_df["_to"])
    )
    joined = captures.join(F.broadcast(intervals_df), join_condition, "left").drop(
        "_page", "_from", "_to"
    )
    return joined, {f"{page}/{start}": specs for page, start, _, specs in intervals}


def fingerprint_layouts(layouts: Layouts) -> list[LayoutInterval]:
    """Hash the specs of each interval in ``layouts``, producing a fingerprint that can be stored and compared."""
    return sorted(
        LayoutInterval(
            *key, start, end, sha256(repr(sorted(specs.items())).encode()).hexdigest()
        )
        for key, layout in layouts.items()
        for start, end, specs in _iter_version_intervals(layout)
    )


def differences(
    old: Sequence[LayoutInterval], new: Sequence[LayoutInterval]
) -> Iterator[LayoutInterval]:
    """Yield the intervals in which two layout fingerprints differ."""
    for page_type in {interval[:2] for interval in (*old, *new)}:
        sides = [
            [interval for interval in side if interval[:2] == page_type]
            for side in (old, new)
        ]
        bounds = {
            bound
            for side in sides
            for interval in side
            for bound in (interval.start, interval.end)
        }
        for start, end in pairwise(sorted(bounds)):
            old_digests, new_digests = (
                [
                    interval.digest
                    for interval in side
                    if interval.start <= start < interval.end
                ]
                for side in sides
            )
            if old_digests != new_digests:
                yield LayoutInterval(*page_type, start, end)


def is_within_intervals(intervals: Collection[LayoutInterval]) -> Column:
    """Build a predicate that matches captures in any of ``intervals`` and can be pushed down to the scan."""

    def build_predicate(interval: LayoutInterval) -> Column:
        predicate = (F.col("site") == interval.site) & (F.col("kind") == interval.kind)
        if interval.start not in _UNBOUNDED_PERIOD:
            predicate &= F.col("captured_at") >= F.timestamp_micros(
                F.lit(interval.start)
            )
        if interval.end not in _UNBOUNDED_PERIOD:
            predicate &= F.col("captured_at") < F.timestamp_micros(F.lit(interval.end))
        return predicate

    return reduce(or_, map(build_predicate, sorted(intervals)), F.lit(False))


def _iter_version_intervals(
    layout: Spec | list[VersionedSpec],
) -> Iterator[tuple[int, int, dict[int, Spec]]]:
    versions = layout if isinstance(layout, list) else [VersionedSpec(layout)]
    for start, end in pairwise(
        sorted({bound for version in versions for bound in version.period()})
    ):
        specs = {
            version.number: version.spec
            for version in versions
            if start in range(*version.period())
        }
        if specs:
            yield start, end, specs
