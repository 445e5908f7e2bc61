"""Build all or selected models in a warehouse, with optional quality checks and support for resuming."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staygrid.operators.flags import MAX_FLAGS
from staygrid.plans.lineage import (
    MODEL_CHAINS,
    MART,
    MODELS,
    TABLES,
    Model,
    with_upstream,
)
from staygrid.quality.suite import (
    CheckResults,
    check_model,
    raise_on_failures,
    store_report,
)
from staygrid.runtime import local_table, run_concurrently
from staygrid.sources.csv_load import load_delivery
from staygrid.sources.warehouse import NotBuiltError, Warehouse

STATUS_TABLE = "build_status"

# These tables hold the only copy of merged updates. The other two tables can be rebuilt from them.
_MERGE_TARGET_TABLES = (
    "listings_clean",
    "verifications_wide",
    "listing_dimension",
    "calendar_daily",
    "amenity_history",
)

_log = logging.getLogger(__name__)


class BuildStoppedError(RuntimeError):
    """Raised when a build is stopped on request. Tables completed so far remain published."""


class MergedUpdatesError(RuntimeError):
    """Raised when rebuilding from the raw tables would discard updates merged since the last build."""


@dataclass
class Build:
    """Builds and checks models in one warehouse.

    ``sources`` maps names to raw tables; any others are read from the warehouse. ``as_of`` is the end
    date for open amenity periods. With ``strict``, an unparseable value fails the build.

    ``input_id`` identifies the source data, for example by its ``fingerprint``. It is recorded with
    each table, so a later build with the same ID and settings skips tables that are already complete.

    The build fails if a wide table has more than ``max_flags`` labels. It also refuses to overwrite a table with
    merged feed updates, unless ``discard_updates`` is set to confirm that the sources now include them.
    """

    warehouse: Warehouse
    sources: Mapping[str, DataFrame] = field(default_factory=dict)
    as_of: dt.date = field(default_factory=dt.date.today)
    strict: bool = False
    input_id: str | None = None
    max_flags: int = MAX_FLAGS
    discard_updates: bool = False
    _current_views: set[str] = field(default_factory=set, init=False, repr=False)

    def run(
        self,
        select: Collection[str] = MODELS,
        should_stop: Callable[[str], bool] | None = None,
    ) -> None:
        """Publish the selected models without running checks. Unselected tables are read as stored.

        ``should_stop`` is called before each table is written, for example to enforce a deadline.
        """
        run_id = self._next_run()

        def build_model(model: Model) -> None:
            if model.layout and should_stop and should_stop(model.name):
                raise BuildStoppedError(f"Stopped before {model.name}")
            self._publish(model, run_id)

        self._in_order(select, build_model)

    def run_with_checks(self, select: Collection[str] = MODELS) -> None:
        """Publish and check each selected model, skipping models downstream of a failed check.

        Writes the ``build_status`` and ``quality_report`` tables, then raises ``ChecksFailedError`` if
        any check failed. Existing versions of skipped models are left unchanged.
        """
        run_id = self._next_run()
        results: dict[str, CheckResults] = {}

        def build_and_check_model(model: Model) -> None:
            if not any(
                name in results and results[name].failed_checks
                for name in with_upstream(model.name)
            ):
                self._publish(model, run_id)
                results[model.name] = check_model(model.name, self.read(model.name))

        self._in_order(select, build_and_check_model)
        status_rows = [
            _status_row(name, results.get(name)) for name in MODELS if name in select
        ]
        schema = "model string, status string, row_count bigint, failed_checks int"
        with self.warehouse.transaction() as txn:
            txn.replace(
                STATUS_TABLE, local_table(txn.spark, status_rows, schema).coalesce(1)
            )
            store_report(txn, results.values())
        raise_on_failures(list(results.values()))

    def check(self, select: Collection[str] = MODELS) -> None:
        """Run quality checks on built models without modifying them.

        Writes the ``quality_report`` table, then raises ``ChecksFailedError`` if any check failed.
        """
        self._current_views.clear()
        checks = [partial(check_model, name, self.read(name)) for name in select]
        results = run_concurrently(self.warehouse.spark, checks)
        store_report(self.warehouse, results)
        raise_on_failures(results)

    def read(self, name: str) -> DataFrame:
        """Read a raw table or model by name. Views are refreshed unless already published in this run."""
        if name in self.sources:
            return self.sources[name]
        is_view = (
            name in MODELS
            and not MODELS[name].layout
            and name not in self.warehouse.tables
        )
        if is_view and name not in self._current_views:
            self._publish_view(MODELS[name])
        return self.warehouse.read(name)

    def expose(self) -> None:
        """Register the stored tables, and the views whose inputs exist, as Spark SQL temp views."""
        for name in {*MODELS, *self.warehouse.tables}:
            with suppress(NotBuiltError):
                self.read(name).createOrReplaceTempView(
                    self.warehouse.view_prefix + name
                )

    def guard_updates(self, select: Collection[str] = MODELS) -> None:
        """Raise ``MergedUpdatesError`` if building these models would discard merged updates."""
        tables = self.warehouse.tables
        merged = [
            name
            for name in _MERGE_TARGET_TABLES
            if name in select and name in tables and tables[name].merges
        ]
        if (
            conflicts := [name for name in merged if not self._is_finished(name)]
        ) and not self.discard_updates:
            raise MergedUpdatesError(
                f"Rebuilding would discard the updates merged into {', '.join(conflicts)}"
            )

    def _define(self, model: Model) -> DataFrame:
        settings = {setting: getattr(self, setting) for setting in model.settings}
        return model.define(*map(self.read, model.inputs), **settings)

    def _publish_view(self, model: Model) -> None:
        self.warehouse.publish_view(model.name, self._define(model))
        self._current_views.add(model.name)

    def _publish(self, model: Model, run_id: int) -> None:
        if not model.layout:
            self._publish_view(model)
        elif self._is_finished(model.name):
            _log.info("Kept %s", model.name)
        else:
            self.warehouse.replace(
                model.name,
                self._define(model),
                model.layout,
                run=run_id,
                **self._stamp(),
            )
            _log.info("Stored %s", model.name)

    def _in_order(
        self, select: Collection[str], process_model: Callable[[Model], None]
    ) -> None:
        if unknown := set(select) - set(MODELS):
            raise ValueError(f"Unknown models: {', '.join(sorted(unknown))}")
        self.guard_updates(select)

        def run_chain(chain: Sequence[Model]) -> None:
            for model in chain:
                if model.name in select:
                    process_model(model)

        self._current_views.clear()
        run_concurrently(
            self.warehouse.spark, [partial(run_chain, chain) for chain in MODEL_CHAINS]
        )
        run_chain([MART])

    def _stamp(self) -> dict:
        return {
            "input_id": self.input_id,
            "as_of": self.as_of.isoformat(),
            "strict": self.strict,
        }

    def _next_run(self) -> int:
        return 1 + max(
            (table.notes.get("run", 0) for table in self.warehouse.tables.values()),
            default=0,
        )

    def _is_finished(self, name: str) -> bool:
        """Return whether the table and its upstream tables match this input and settings, with none newer than it."""
        tables = self.warehouse.tables
        if self.input_id is None or name not in tables or name not in TABLES:
            return False
        lineage_notes = [
            tables[table].notes if table in tables else {}
            for table in with_upstream(name) & set(TABLES)
        ]
        same_input = all(
            self._stamp().items() <= notes.items() for notes in lineage_notes
        )
        return same_input and tables[name].notes["run"] == max(
            notes["run"] for notes in lineage_notes
        )


def _status_row(name: str, results: CheckResults | None) -> tuple:
    if results is None:
        return name, "skipped", None, None
    return (
        name,
        "failed" if results.failed_checks else "passed",
        results.row_count,
        len(results.failed_checks),
    )


def build_delivery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: dt.date | None = None,
    checks: bool = False,
    **settings,
) -> Warehouse:
    """Load a directory of CSV files and build every model from it, replacing all tables under ``output_dir``.

    With ``checks``, models downstream of a failed check are skipped and ``ChecksFailedError`` is raised at
    the end. Additional ``settings`` are passed to ``Build``.
    """
    warehouse = Warehouse(spark, output_dir)
    build = Build(warehouse, as_of=as_of or dt.date.today(), **settings)
    build.guard_updates()
    load_delivery(warehouse, input_dir)
    if checks:
        build.run_with_checks()
    else:
        build.run()
    return warehouse
