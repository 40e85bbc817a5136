"""Output tables: Parquet directories that gain one numbered batch per write.

    rows/batch=7/        the rows of the seventh write
    replaced/batch=7/    the keys whose earlier rows it replaces, if any
    state/7.json         the schema and the active batches, written last

The cost of a write depends on its own rows, not on the table size. A write is committed only once
its state file exists, so an interrupted job leaves the table unchanged. Stored files are never
modified or deleted, which also keeps earlier reads valid. Concurrent writers are not supported.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from itertools import pairwise
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from pricecrate.session import run_in_parallel
from pricecrate.sources.filesystem import Folder, escape_glob
from pricecrate.sources.schemas import (
    SchemaMismatch,
    align_record_fields,
    column_types,
    merge_record_fields,
)

_BATCH_DIR_PATTERN = r"batch=(\d+)"


@dataclass
class _State:
    schema: dict
    rows: list[int] = field(default_factory=list)
    replaced: list[int] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    # For each column added by schema evolution: the first batch that contains it, and its default value.
    added: dict[str, tuple[int, object]] = field(default_factory=dict)

    def between(self, start: int, end: int) -> "_State":
        rows, replaced = (
            [batch_id for batch_id in ids if start <= batch_id < end]
            for ids in (self.rows, self.replaced)
        )
        return _State(self.schema, rows, replaced, self.key, self.added)


class Table:
    """A stored table that supports overwrite, append and replace by key."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._partition_by = list(partition_by)
        self.path = self._folder.path

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._state() is not None

    def read(self, stream_reader: DataStreamReader | None = None) -> DataFrame:
        """Read the current snapshot, as a file stream if ``stream_reader`` is given. Later writes don't affect it."""
        return self._current(self._existing_state(), stream_reader)

    def history(self) -> DataFrame:
        """Read all rows still in storage, including superseded and uncommitted ones."""
        state = self._existing_state()
        return self._current(
            _State(
                state.schema,
                self._folder.numbers("rows", _BATCH_DIR_PATTERN),
                added=state.added,
            )
        )

    def batch_count(self) -> int:
        """Return the number of batches that a read has to scan."""
        state = self._state()
        return len(state.rows) if state else 0

    def last_batch(self) -> DataFrame:
        """Read only the rows of the latest batch."""
        state = self._existing_state()
        schema = StructType.fromJson(state.schema)
        return self._scan("rows", state.rows[-1:], schema).select(*schema.names)

    def before_last_batch(self) -> DataFrame:
        """Read the table without applying the latest batch. At least one earlier active batch must exist."""
        state = self._existing_state()
        return self._current(state.between(0, state.rows[-1]))

    def overwrite(self, df: DataFrame) -> Self:
        """Overwrite the whole table with ``df``."""
        return self._write(df, _State(df.schema.jsonValue()))

    def append(
        self, df: DataFrame, new_columns: Mapping[str, object] | None = None
    ) -> Self:
        """Append ``df``, creating the table if needed. Columns are matched by name and can't change type.

        ``new_columns`` maps columns to add, if missing, to their default values. A default applies to all earlier rows
        and to later batches that omit the column. Array-of-struct columns also gain new fields, which are null where
        absent. Neither kind of schema evolution rewrites stored rows.
        """
        return self._write(df, self._widened(df, new_columns or {}))

    def replace(
        self,
        df: DataFrame,
        keys_df: DataFrame | None,
        new_columns: Mapping[str, object] | None = None,
    ) -> Self:
        """Atomically delete the stored rows that match ``keys_df`` and ``append`` the rows of ``df``.

        A key with no rows in ``df`` is only deleted. The operation is idempotent. If ``keys_df`` is None,
        the whole table is overwritten.
        """
        if keys_df is None:
            return self.overwrite(df)
        state = self._widened(df, new_columns or {})
        if state.key and set(state.key) != set(keys_df.columns):
            raise SchemaMismatch(
                f"{self.path} is replaced by {state.key}, not by {keys_df.columns}"
            )
        return self._write(df, state, keys_df if state.rows else None)

    def compact(self) -> Self:
        """Compact the table into one batch, so that reads no longer have to filter out replaced rows."""
        return self._write(self.read(), self._existing_state().between(0, 0))

    def compact_recent(self) -> Self:
        """Compact recent batches, starting at the first that covers no more writes than all later ones combined.

        Large older batches are left untouched, so each row is rewritten only a logarithmic number of times.
        """
        state = self._existing_state()
        batch_pairs = pairwise([0, *state.rows])
        start = next(
            (
                batch_id
                for prev_id, batch_id in batch_pairs
                if batch_id - prev_id <= state.rows[-1] - batch_id
            ),
            0,
        )
        older = state.between(0, start)
        recent = state.between(start, state.rows[-1] + 1)
        keys_df = (
            self._replaced_keys(recent).drop("batch").distinct()
            if older.rows and recent.replaced
            else None
        )
        return self._write(self._current(recent), older, keys_df)

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded and uncommitted batches, for the storage retention job to delete."""
        state = self._existing_state()
        return [
            self._batch_path(subfolder, batch_id)
            for subfolder, active_ids in (
                ("rows", state.rows),
                ("replaced", state.replaced),
            )
            for batch_id in self._folder.numbers(subfolder, _BATCH_DIR_PATTERN)
            if batch_id not in active_ids and batch_id < state.rows[-1]
        ]

    def _write(
        self, df: DataFrame, state: _State, keys_df: DataFrame | None = None
    ) -> Self:
        if "batch" in map(str.lower, df.columns):
            raise SchemaMismatch(
                f"rename the column batch: {self.path} numbers its writes under that name"
            )
        schema = StructType.fromJson(state.schema)
        for name, (_, default) in state.added.items():
            if name.lower() not in map(str.lower, df.columns):
                df = df.withColumn(name, F.lit(default).cast(schema[name].dataType))
        df = align_record_fields(df, schema)
        if column_types(df.schema) != column_types(schema):
            raise SchemaMismatch(
                f"{self.path} holds {schema.simpleString()}, not {df.schema.simpleString()}"
            )

        batch_id = max(self._folder.numbers("rows", _BATCH_DIR_PATTERN), default=0) + 1
        self._folder.create(f"rows/batch={batch_id}")
        writes = [
            lambda: df.write.parquet(
                self._batch_path("rows", batch_id), "append", self._partition_by
            )
        ]
        state.rows.append(batch_id)
        if keys_df is not None:
            typed_keys_df = keys_df.select(
                *(F.col(name).cast(schema[name].dataType) for name in keys_df.columns)
            )
            writes.append(
                lambda: typed_keys_df.write.parquet(
                    self._batch_path("replaced", batch_id)
                )
            )
            state.replaced.append(batch_id)
            state.key = keys_df.columns
        run_in_parallel(self._spark, *writes)
        self._folder.write_text(f"state/{batch_id}.json", json.dumps(asdict(state)))
        return self

    def _state(self) -> _State | None:
        batch_ids = self._folder.numbers("state", r"(\d+)\.json")
        return (
            _State(**json.loads(self._folder.read_text(f"state/{batch_ids[-1]}.json")))
            if batch_ids
            else None
        )

    def _widened(self, df: DataFrame, new_columns: Mapping[str, object]) -> _State:
        state = self._state() or _State(df.schema.jsonValue())
        schema = merge_record_fields(StructType.fromJson(state.schema), df.schema)
        for name, default in new_columns.items():
            if name not in schema.names:
                schema.add(df.schema[name])
                state.added[name] = state.rows[-1] + 1, default
            state.added.setdefault(name, (0, default))
        state.schema = schema.jsonValue()
        return state

    def _existing_state(self) -> _State:
        state = self._state()
        if state is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return state

    def _batch_path(self, subfolder: str, batch_id: int) -> str:
        return f"{self.path}/{subfolder}/batch={batch_id}"

    def _current(
        self, state: _State, stream_reader: DataStreamReader | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(state.schema)
        df = self._scan("rows", state.rows, schema, stream_reader)
        if state.replaced:
            tombstones_df = (
                self._replaced_keys(state)
                .groupBy(*state.key)
                .agg(F.max("batch").alias("replaced_in"))
            )
            key_conditions = [
                df[name].eqNullSafe(tombstones_df[name]) for name in state.key
            ]
            df = df.join(
                tombstones_df,
                [*key_conditions, F.col("batch") < F.col("replaced_in")],
                "left_anti",
            )
        for name, (first_batch_id, default) in state.added.items():
            backfill = F.when(
                F.col("batch") < first_batch_id,
                F.lit(default).cast(schema[name].dataType),
            )
            df = df.withColumn(name, backfill.otherwise(F.col(name)))
        return df.select(*schema.names)

    def _replaced_keys(self, state: _State) -> DataFrame:
        schema = StructType.fromJson(state.schema)
        return self._scan(
            "replaced", state.replaced, StructType([schema[name] for name in state.key])
        )

    def _scan(
        self,
        subfolder: str,
        batch_ids: list[int],
        schema: StructType,
        stream_reader: DataStreamReader | None = None,
    ) -> DataFrame:
        reader = (stream_reader or self._spark.read).option(
            "basePath", f"{self.path}/{subfolder}"
        )
        reader = reader.schema(StructType(list(schema)).add("batch", "long"))
        if stream_reader:
            return reader.parquet(
                f"{escape_glob(self.path)}/{subfolder}/batch={{{','.join(map(str, batch_ids))}}}"
            )
        return reader.parquet(
            *(
                escape_glob(self._batch_path(subfolder, batch_id))
                for batch_id in batch_ids
            )
        )


def save(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the table at ``path``, overwriting any existing table, and read it back."""
    return Table(df.sparkSession, path).overwrite(df).read()
