"""Merge-on-read upserts whose cost scales with the size of the change rather than the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by

from wattloom.functions.aggregates import MergeFunctions, build_merge_aggregates
from wattloom.paths import SharedPath
from wattloom.sinks.folder import FolderSink
from wattloom.sources.tables import create_empty_df

_VERSION_COLUMN = "_version"


class LayeredTable:
    """A single-writer table with one row per key, stored as a few Parquet layers.

    An upsert appends a layer of changed rows without reading existing data. Reads merge each key's
    rows using `merges`, which maps columns to aggregate functions; by default the latest row wins.

    When there are more than `max_layers`, the newest layers are compacted into one. An older layer
    is included only if it is no larger than their combined size, so small changes do not rewrite a
    large table. Each layer is written atomically and named after its version range, so a crash at
    any point leaves the table valid. Superseded layers from an earlier run are ignored, not deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merges: MergeFunctions | None = None,
        max_layers: int = 12,
    ):
        self.keys = list(keys)
        self._spark = spark
        self._folder = FolderSink(path)
        self._empty = create_empty_df(spark, f"{schema}, {_VERSION_COLUMN} BIGINT")
        self._merges = merges
        self._max_layers = max_layers
        self._written_here: set[range] = set()

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to `only`, which has some key columns."""
        rows = self._scan(self._layers())
        if only is not None:
            rows = rows.join(only, only.columns, "left_semi")
        return self._combine(rows).drop(_VERSION_COLUMN)

    def upsert(self, changes: DataFrame, version: int | None = None) -> None:
        """Apply changes as the next version. A `version` that the table already has is skipped.

        Streaming sums pass their batch number so that a replayed batch is not double-counted.
        Without `merges`, upserts are idempotent, but `changes` must have one row per key.
        """
        layers = self._layers()
        next_version = layers[-1].stop if layers else 0
        version = next_version if version is None else version
        if version < next_version:
            return
        rows = changes.withColumn(_VERSION_COLUMN, lit(version))
        layer = range(version, version + 1)
        self._write(self._combine(rows) if self._merges else rows, layer)
        if len(layers) >= self._max_layers:
            self._fold_newest([*layers, layer])

    def _fold_newest(self, layers: list[range]) -> None:
        sizes = [self._path(layer).size() for layer in layers]
        start_index = len(layers) - 2
        while start_index > 0 and sizes[start_index - 1] <= sum(sizes[start_index:]):
            start_index -= 1
        to_compact = layers[start_index:]
        self._write(
            self._combine(self._scan(to_compact)),
            range(to_compact[0].start, to_compact[-1].stop),
        )
        for layer in self._written_here.intersection(to_compact):
            self._path(layer).remove()
            self._written_here.remove(layer)

    def _layers(self) -> list[range]:
        """Return the layers that compaction has not superseded, oldest first."""
        all_layers = [
            range(*map(int, name.split("-")))
            for name in self._folder.loads(self._spark)
        ]
        active_layers: list[range] = []
        for layer in sorted(all_layers, key=lambda layer: (layer.start, -layer.stop)):
            if not active_layers or layer.start >= active_layers[-1].stop:
                active_layers.append(layer)
        return active_layers

    def _combine(self, rows: DataFrame) -> DataFrame:
        value_columns = [name for name in self._empty.columns if name not in self.keys]
        default_merges = dict.fromkeys(
            value_columns, lambda name: max_by(name, _VERSION_COLUMN)
        )
        return rows.groupBy(*self.keys).agg(
            *build_merge_aggregates({**default_merges, **(self._merges or {})})
        )

    def _scan(self, layers: list[range]) -> DataFrame:
        paths = [str(self._path(layer)) for layer in layers]
        return (
            self._spark.read.schema(self._empty.schema).parquet(*paths)
            if paths
            else self._empty
        )

    def _write(self, rows: DataFrame, layer: range) -> None:
        self._folder.append(rows.to(self._empty.schema), _format_layer_name(layer))
        self._written_here.add(layer)

    def _path(self, layer: range) -> SharedPath:
        return self._folder.load_folder(self._spark, _format_layer_name(layer))


def _format_layer_name(layer: range) -> str:
    return f"{layer.start}-{layer.stop}"
