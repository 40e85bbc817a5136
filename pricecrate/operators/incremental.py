"""Incrementally maintain a stored result from input batches that may arrive in any order."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecrate.operators.joins import lookup
from pricecrate.sources.table import Table

NUM_BUCKETS = 32
# Compact recent batches once a table has this many, to bound the number of files a stream has to open.
MAX_BATCHES = 100


class ScopeContext(NamedTuple):
    """A set of ``scopes``, all their logged ``facts``, and an ``in_range`` predicate on the first scope column."""

    scopes: DataFrame
    facts: DataFrame
    in_range: Column


class FactLog:
    """An append-only table of narrow facts, partitioned for efficient reads of a few scopes at a time.

    Args:
        scope: Fact columns that identify a scope. The first must not be null.
        bucket_by: Scope columns to hash-partition the log by. Defaults to the first. Reads for a batch
            are pruned to its buckets and to its range of the first scope column.
        buckets: Number of hash buckets. Cannot be changed once the log exists.
        by_leading: Whether to also partition by the first scope column. Use for low-cardinality columns, such as month.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        scope: Sequence[str],
        bucket_by: Sequence[str] = (),
        buckets: int = NUM_BUCKETS,
        by_leading: bool = False,
        max_batches: int = MAX_BATCHES,
    ):
        # The column name includes the bucket count, so the log rejects facts that were bucketed differently.
        self._bucket = f"bucket_of_{buckets}"
        self._bucket_value = F.pmod(
            F.xxhash64(*(bucket_by or scope[:1])), F.lit(buckets)
        )
        self._partitions = [scope[0], self._bucket] if by_leading else [self._bucket]
        self._scope = list(scope)
        self._order = self._scope[1:] if by_leading else self._scope[:1]
        self._max_batches = max_batches
        self.table = Table(spark, path, partition_by=self._partitions)

    def append(self, facts: DataFrame) -> DataFrame:
        """Append a batch of facts to the log and return the batch as stored."""
        if self.table.batch_count() >= self._max_batches:
            self.table.compact_recent()
        bucketed = self.bucketed(facts).hint("rebalance", *self._partitions)
        return self.table.append(
            bucketed.sortWithinPartitions(*self._partitions, *self._order)
        ).last_batch()

    def bucketed(self, scopes: DataFrame) -> DataFrame:
        """Add the bucket column, so that ``scopes`` can be passed to ``around`` in place of logged facts."""
        return scopes.withColumn(self._bucket, self._bucket_value)

    def around(
        self, changed_facts: DataFrame, log_subset: DataFrame | None = None
    ) -> ScopeContext:
        """Return the scopes of ``changed_facts`` with all their facts from the log, or from ``log_subset`` if given."""
        leading_col = F.col(self._scope[0])
        partition_cols = [F.col(name) for name in self._partitions]
        min_value, max_value, *partition_values = changed_facts.agg(
            F.min(leading_col), F.max(leading_col), *map(F.collect_set, partition_cols)
        ).first()
        in_range = leading_col.between(F.lit(min_value), F.lit(max_value))

        logged_facts = self.table.read() if log_subset is None else log_subset
        scopes = changed_facts.select(*self._scope).distinct()
        pruned = logged_facts.filter(in_range)
        for partition_col, values in zip(partition_cols, partition_values, strict=True):
            pruned = pruned.filter(partition_col.isin(values))
        return ScopeContext(
            scopes,
            lookup(pruned.drop(self._bucket), scopes, self._scope, "left_semi"),
            in_range,
        )

    def around_last_batch(self) -> ScopeContext:
        """Apply ``around`` to the latest batch. Its own facts are all in scope, so only earlier batches are joined."""
        batch = self.table.last_batch()
        earlier_batches = (
            self.table.before_last_batch()
            if self.table.batch_count() > 1
            else batch.limit(0)
        )
        scopes, facts, in_range = self.around(batch, earlier_batches)
        return ScopeContext(
            scopes,
            batch.filter(in_range).drop(self._bucket).unionByName(facts),
            in_range,
        )


class DerivedTable:
    """A result table that is recomputed incrementally, per scope, from a ``FactLog``.

    Each batch is appended to the log. The affected scopes are then recomputed from all their facts
    and their stored rows are replaced; other scopes are not rewritten. Late-arriving facts can therefore
    insert, update or delete rows, and no state is held in executor memory between batches.

    Args:
        derive: Computes result rows from the facts of a set of scopes. It must tolerate duplicate facts,
            which is what makes merging a batch idempotent.
        context: Reads additional tables that are passed to ``derive`` after the facts. They must contain
            the first scope column, and are filtered to the batch's range of it.
        result_key: Maps scopes to the key columns of the result, if these differ from the scope columns.
        new_columns: Columns that may be missing from the stored result, with their default for existing rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        scope: Sequence[str],
        derive: Callable[..., DataFrame],
        context: Callable[[], Sequence[DataFrame]] = tuple,
        result_key: Callable[[DataFrame], DataFrame] = lambda scopes: scopes,
        buckets: int = NUM_BUCKETS,
        max_batches: int = MAX_BATCHES,
        new_columns: Mapping[str, object] | None = None,
    ):
        self._log = FactLog(
            spark, f"{path}_facts", scope, buckets=buckets, max_batches=max_batches
        )
        self.path = path
        self.result = Table(spark, path)
        self.facts = self._log.table
        self._derive = derive
        self._context = context
        self._result_key = result_key
        self._max_batches = max_batches
        self._new_columns = new_columns

    def merge(self, facts: DataFrame) -> None:
        """Merge one batch of facts."""
        self.refresh(self._log.append(facts))

    def refresh(self, changed_facts: DataFrame) -> None:
        """Recompute the scopes of the already logged ``changed_facts`` and replace their stored rows."""
        if self.result.batch_count() >= self._max_batches:
            self.result.compact_recent()
        self.result.replace(*self.derive_around(changed_facts), self._new_columns)

    def derive_around(
        self, changed_facts: DataFrame, counting: Column | bool = True
    ) -> tuple[DataFrame, DataFrame]:
        """Return result rows and keys for the scopes of ``changed_facts``, using only facts that match ``counting``."""
        scopes, facts, in_range = self._log.around(changed_facts)
        context = (table.filter(in_range) for table in self._context())
        return self._derive(facts.filter(F.lit(counting)), *context), self._result_key(
            scopes
        )

    def read(self) -> DataFrame:
        """Read the current result."""
        return self.result.read()
