"""An append-only, merge-on-read lake that stores each delivery as an immutable layer.

Order layers only add rows. An update layer holds a delivery's latest update for each order.
Updates are resolved at read time: an order's latest update across all layers supersedes its other
rows. A merge therefore writes no more rows than it receives, and a delivery is rolled back by
excluding its layer. The trade-off is read cost: a join that grows with the number of updated
orders, plus one scan per layer until `compact` combines them.
"""

from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from tillbook.functions.money import total
from tillbook.lake.loading import lake_rows
from tillbook.lake.merging import VERSION_SCHEMA, VERSIONED_ORDER_SCHEMA
from tillbook.lake.partitions import BY_DATE
from tillbook.lake.table import Lake
from tillbook.lake.versions import VersionLog
from tillbook.plans.joins import semi_join, anti_join
from tillbook.plans.scratch import (
    empty_table,
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from tillbook.schema import MONEY_TOTAL_TYPE, build_schema
from tillbook.sources.storage import Folder

_LEDGER_ENTRY_SCHEMA = build_schema(
    delivery=StringType(),
    inserted_orders=LongType(),
    updated_orders=LongType(),
    stale_orders=LongType(),
    superseded_rows=LongType(),
    lake_rows=LongType(),
    total_net_revenue=StringType(),
)


@dataclass(frozen=True)
class LakeState:
    """A committed lake state, with its active layers keyed by name.

    `facts` holds the metrics of the step that produced it, and `folder` holds that step's files.
    """

    number: int = 0
    name: str = ""
    folder: str = ""
    orders: Mapping[str, str] = field(default_factory=dict)
    updates: Mapping[str, str] = field(default_factory=dict)
    facts: Mapping[str, Any] = field(default_factory=dict)

    @property
    def is_compaction(self) -> bool:
        """Whether this state was produced by a compaction."""
        return "folded_layers" in self.facts


class LayeredLake:
    """A layered lake at `path`. Steps are idempotent: repeating a step name is a no-op."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: tuple[str, ...] = BY_DATE
    ):
        self.spark = spark
        self._partition_by = partition_by
        self._steps = Folder(spark, f"{path}/steps")
        self._versions = VersionLog(Folder(spark, path))
        # Layers are immutable, so reuse their DataFrames to list each layer's files only once.
        self._layers: dict[str, DataFrame] = {}

    def states(self) -> list[LakeState]:
        """Return all committed states, oldest first."""
        return [LakeState(**manifest) for manifest in self._versions.all()]

    def latest(self) -> LakeState:
        """Return the latest state, or an empty state if nothing has been committed."""
        return LakeState(**self._versions.latest() or {})

    def path_of(self, state: LakeState) -> str:
        """Return the output directory of the step that produced `state`."""
        return f"{self._steps.path}/{state.folder}"

    def read(self, state: LakeState | None = None) -> DataFrame:
        """Read the orders and their version columns as of `state` (default: the latest)."""
        state = state or self.latest()
        if not state.updates:
            return self._rows(state.orders, "orders")
        unchanged_orders, latest_updates = self._resolve(state)
        return unchanged_orders.union(latest_updates)

    def step(self, name: str, transform: Callable[[LakeState], LakeState]) -> LakeState:
        """Apply `transform` to the latest state and commit the result atomically."""
        base_state = self.latest()
        if existing_manifest := self._versions.named(name):
            return LakeState(**existing_manifest)
        folder = self._steps.new_child("step")
        with folder.removed_on_error(), scratch_scope():
            pending = replace(
                base_state,
                number=base_state.number + 1,
                name=name,
                folder=folder.name,
                facts={},
            )
            state = transform(pending)
        if not self._versions.publish(asdict(state), folder):
            folder.remove()
            raise RuntimeError(f"another job got ahead of {name!r}; run it again")
        return state

    def with_orders(self, state: LakeState, orders: DataFrame) -> LakeState:
        """Write cleaned orders as a new layer. Call this within a `step`."""
        self._layer(state.folder, "orders").overwrite(orders.to(VERSIONED_ORDER_SCHEMA))
        return replace(state, orders={**state.orders, state.name: state.folder})

    def with_updates(
        self, state: LakeState, updates: DataFrame, are_newest: bool = False
    ) -> LakeState:
        """Write the latest cleaned update per order as a new layer. Call this within a `step`.

        Set `are_newest` to skip a shuffle if `updates` already comes from `get_latest_updates`.
        """
        return self._with_newest(
            state, updates if are_newest else get_latest_updates(updates)
        )

    def add(self, raw_orders: DataFrame, name: str) -> LakeState:
        """Clean and append raw orders without deduplicating them."""
        return self.step(
            name, lambda state: self.with_orders(state, lake_rows(raw_orders))
        )

    def merge(
        self, updates: DataFrame, name: str, keep_stale: bool = False
    ) -> LakeState:
        """Clean and upsert a delivery of raw updates, recording its metrics in the `ledger`.

        Updates older than the stored version are written only if `keep_stale` is set. `withdraw`
        needs them, because a stale update may become the latest after a rollback.
        """

        def apply_merge(state: LakeState) -> LakeState:
            version = F.struct(*VERSION_SCHEMA.names)
            is_insert = F.isnull("old_version")
            is_newer = version > F.col("old_version")
            latest_updates = materialize(get_latest_updates(lake_rows(updates)))
            existing = semi_join(
                self.read(state), latest_updates.select("order_id")
            ).groupBy("order_id")
            existing = existing.agg(
                F.max(version).alias("old_version"), F.count("*").alias("old_rows")
            )
            joined_df, metrics = materialize_with_metrics(
                latest_updates.join(existing, "order_id", "left"),
                inserted_orders=F.count_if(is_insert),
                updated_orders=F.count_if(is_newer),
                stale_orders=F.count_if(~is_newer),
                superseded_rows=total(F.when(is_newer, F.col("old_rows"))),
            )
            state = self._with_newest(
                state, joined_df.filter(is_insert | is_newer | keep_stale)
            )
            row_count, revenue = (
                self.read(state).agg(F.count("*"), total("net_revenue")).first()
            )
            metrics |= {
                "delivery": name,
                "lake_rows": row_count,
                "total_net_revenue": str(revenue),
            }
            dropped_stale = not keep_stale and metrics["stale_orders"] > 0
            return replace(state, facts={**metrics, "lost_stale": dropped_stale})

        return self.step(name, apply_merge)

    def ledger(self) -> DataFrame:
        """Return one row per committed merge, with its metrics and the resulting lake totals."""
        entries = [state.facts for state in self.states() if "delivery" in state.facts]
        ledger = self.spark.createDataFrame(entries, _LEDGER_ENTRY_SCHEMA)
        return ledger.withColumn(
            "total_net_revenue", F.col("total_net_revenue").cast(MONEY_TOTAL_TYPE)
        )

    def withdraw(self, delivery: str) -> DataFrame:
        """Permanently roll back the updates in `delivery`, as if it had never been merged.

        Returns each order whose latest update came from that delivery, with the restored update
        (if any), its row count after the rollback and its change in revenue.
        """

        def apply_rollback(state: LakeState) -> LakeState:
            delivery_state = LakeState(**self._versions.named(delivery) or {})
            if delivery not in state.updates or delivery_state.is_compaction:
                raise KeyError(
                    f"{delivery!r} is no delivery of updates since the last compaction"
                )
            later_states = self.states()[delivery_state.number :]
            if any(later_state.facts.get("lost_stale") for later_state in later_states):
                raise ValueError(
                    f"merges after {delivery!r} did not keep their stale updates"
                )
            remaining_layers = {
                name: layer for name, layer in state.updates.items() if name != delivery
            }
            return replace(state, updates=remaining_layers)

        state_after = self.step(f"withdrawal of {delivery}", apply_rollback)
        state_before = LakeState(**self._versions.numbered(state_after.number - 1))
        withdrawn_df = self._rows({delivery: state_before.updates[delivery]}, "updates")
        reversals_df = materialize(
            semi_join(
                self.read(state_before), withdrawn_df.select("order_id", "update_id")
            ).selectExpr(
                "order_id",
                "update_id AS withdrawn_update_id",
                "-net_revenue AS net_revenue",
            )
        )
        restored_df = semi_join(self.read(state_after), reversals_df.select("order_id"))
        return (
            reversals_df.unionByName(restored_df, allowMissingColumns=True)
            .groupBy("order_id")
            .agg(
                F.max("withdrawn_update_id").alias("withdrawn_update_id"),
                F.max("update_id").alias("restored_update_id"),
                (F.count("*") - 1).alias("rows_after"),
                total("net_revenue").alias("revenue_change"),
            )
        )

    def compact(self) -> LakeState:
        """Compact the lake into one order layer and one update layer, dropping superseded rows.

        Query results and the effect of later steps are unchanged. Old layers are retained for
        reading earlier states, but a compacted delivery can no longer be rolled back. This is a
        no-op if there is at most one layer of each type.
        """

        def apply_compaction(state: LakeState) -> LakeState:
            metrics = {"folded_layers": len(state.orders) + len(state.updates)}
            empty_state = replace(state, orders={}, updates={}, facts=metrics)
            if not state.updates:
                return self.with_orders(empty_state, self.read(state))
            unchanged_orders, latest_updates = self._resolve(state)
            return self._with_newest(
                self.with_orders(empty_state, unchanged_orders), latest_updates
            )

        latest_state = self.latest()
        if len(latest_state.orders) <= 1 and len(latest_state.updates) <= 1:
            return latest_state
        return self.step(f"compaction after {latest_state.name}", apply_compaction)

    def _resolve(self, state: LakeState) -> tuple[DataFrame, DataFrame]:
        """Return the rows of orders with no updates, and the latest update per updated order."""
        orders = self._rows(state.orders, "orders")
        updates = self._rows(state.updates, "updates")
        # Each order has at most one update per layer, so window partitions stay small.
        version_window = Window.partitionBy("order_id").orderBy(
            *map(F.desc, VERSION_SCHEMA.names)
        )
        latest_updates = updates.withColumn(
            "age", F.row_number().over(version_window)
        ).filter("age = 1")
        return anti_join(orders, updates.select("order_id")), latest_updates.drop("age")

    def _with_newest(self, state: LakeState, latest_updates: DataFrame) -> LakeState:
        self._layer(state.folder, "updates").overwrite(
            latest_updates.to(VERSIONED_ORDER_SCHEMA)
        )
        return replace(state, updates={**state.updates, state.name: state.folder})

    def _layer(self, folder: str, layer_type: str) -> Lake:
        path = f"{self._steps.path}/{folder}/{layer_type}"
        return Lake(self.spark, path, self._partition_by, VERSIONED_ORDER_SCHEMA)

    def _rows(self, folders: Mapping[str, str], layer_type: str) -> DataFrame:
        layers = [self._layer(folder, layer_type) for folder in folders.values()]
        for layer in layers:
            if layer.path not in self._layers:
                self._layers[layer.path] = layer.read()
        layer_dfs = [self._layers[layer.path] for layer in layers]
        return reduce(
            DataFrame.union,
            layer_dfs or [empty_table(self.spark, VERSIONED_ORDER_SCHEMA)],
        )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate cleaned `updates`, keeping the latest version of each order."""
    latest_row = F.max_by(F.struct("*"), F.struct(*VERSION_SCHEMA.names))
    return (
        updates.to(VERSIONED_ORDER_SCHEMA)
        .groupBy("order_id")
        .agg(latest_row.alias("row"))
        .select("row.*")
    )
