"""The 53 data quality checks for the twelve models, and the quality report."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from staygrid.functions.text import quoted
from staygrid.models.calendar import DAY_KEYS, WEEK, repartition_by_listing_week
from staygrid.operators.checks import overlapping_periods, find_duplicate_keys
from staygrid.operators.stacking import with_label_columns, union_all
from staygrid.runtime import local_table
from staygrid.sources.warehouse import Warehouse

REPORT_TABLE = "quality_report"

# Predicates that match invalid rows. A predicate that evaluates to null is not a violation.
INVALID_LISTING = """
    accommodates_count < 1
    OR least(bedrooms_count, beds_count, bathroom_count, price, review_count, review_scores_rating) < 0
"""
REVIEWS_OUT_OF_ORDER = "last_review_date < first_review_date"
ENDS_BEFORE_START = "valid_to < valid_from"
DOUBLE_BOOKED = "reservation_count > 1"
INVALID_STAY_LIMITS = (
    "least(minimum_nights, maximum_nights) < 0 OR minimum_nights > maximum_nights"
)


@dataclass(frozen=True)
class Checks:
    """Data quality constraints for one model.

    ``forbidden`` maps check names to row-level predicates; ``searches`` maps them to functions that return violations.
    """

    not_null: tuple[str, ...]
    unique: tuple[str, ...] = ()
    true_or_false: tuple[str, ...] = ()
    forbidden: Mapping[str, str] = field(default_factory=dict)
    searches: Mapping[str, Callable[[DataFrame], DataFrame]] = field(
        default_factory=dict
    )


def repeated_days(rows: DataFrame, row_count: int | None = None) -> DataFrame:
    """Find duplicate (listing, date) keys, repartitioning first to bound task size.

    Nearly all keys are unique, so map-side aggregation would buffer a whole scan task's keys for little reduction.
    """
    return find_duplicate_keys(
        repartition_by_listing_week(rows.select(*DAY_KEYS), row_count),
        [*DAY_KEYS, WEEK],
    ).drop(WEEK)


_PERIOD_COLUMNS = ("listing_id", "valid_from", "valid_to")
_DAY_COLUMNS = (*DAY_KEYS, "is_available", "reservation_count")

CHECKS = {
    "listings_clean": Checks(
        not_null=("listing_id", "host_id"),
        unique=("listing_id",),
        true_or_false=("is_entire_property", "is_private_room"),
        forbidden={
            "check_listing_metrics": INVALID_LISTING,
            "check_review_dates": REVIEWS_OUT_OF_ORDER,
        },
    ),
    "verifications_long": Checks(
        not_null=("listing_id", "host_id", "host_verification")
    ),
    "verifications_wide": Checks(not_null=("listing_id",), unique=("listing_id",)),
    "listing_dimension": Checks(
        not_null=("listing_id", "host_id"), unique=("listing_id",)
    ),
    "calendar_clean": Checks(
        not_null=(*DAY_KEYS, "is_available"), true_or_false=("is_available",)
    ),
    "calendar_daily": Checks(
        not_null=_DAY_COLUMNS,
        true_or_false=("is_available",),
        forbidden={
            "check_single_reservation": DOUBLE_BOOKED,
            "check_night_limits": INVALID_STAY_LIMITS,
        },
        searches={"check_daily_grain": repeated_days},
    ),
    "amenity_changes_clean": Checks(not_null=("listing_id", "change_at")),
    "amenity_history": Checks(
        not_null=("snapshot_key", *_PERIOD_COLUMNS), unique=("snapshot_key",)
    ),
    "amenities_long": Checks(not_null=("amenity", *_PERIOD_COLUMNS)),
    "amenities_standardized": Checks(not_null=("amenity", *_PERIOD_COLUMNS)),
    "amenities_wide": Checks(
        not_null=_PERIOD_COLUMNS,
        forbidden={"check_period_order": ENDS_BEFORE_START},
        searches={
            "check_period_overlap": partial(overlapping_periods, key="listing_id")
        },
    ),
    "listings_daily_mart": Checks(
        not_null=_DAY_COLUMNS,
        true_or_false=("is_available",),
        searches={"check_mart_grain": repeated_days},
    ),
}


@dataclass(frozen=True)
class CheckResults:
    """A model's row count and its failure count per check."""

    model: str
    row_count: int
    failures: Mapping[str, int]

    @property
    def failed_checks(self) -> list[str]:
        return [name for name, count in self.failures.items() if count]


class ChecksFailedError(RuntimeError):
    """One or more checks failed. Raised only after the report has been written."""

    def __init__(self, results: Iterable[CheckResults]):
        self.findings = list(results)
        failed = (
            f"{r.model} {name} ({r.failures[name]})"
            for r in self.findings
            for name in r.failed_checks
        )
        super().__init__("Failed checks: " + "; ".join(failed))


def check_model(model: str, rows: DataFrame) -> CheckResults:
    """Run a model's checks in a single query, with all row-level checks sharing one scan."""
    checks = CHECKS[model]
    count_exprs = {
        "rows": "count(*)",
        **{
            f"not_null:{column}": f"count_if({column} IS NULL)"
            for column in checks.not_null
        },
        **{
            f"accepted_values:{column}": f"count(DISTINCT if({column} IN (true, false), NULL, {column}))"
            for column in checks.true_or_false
        },
        **{
            name: f"count_if({condition})"
            for name, condition in checks.forbidden.items()
        },
    }
    violations = {
        **{
            f"unique:{column}": find_duplicate_keys(rows, [column])
            for column in checks.unique
        },
        **{
            name: find_violations(rows)
            for name, find_violations in checks.searches.items()
        },
    }
    counts_df = rows.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in count_exprs.items())
    )
    result_dfs = [
        counts_df.unpivot([], None, "check_name", "failures"),
        *(
            with_label_columns(df.selectExpr("count(*) AS failures"), check_name=name)
            for name, df in violations.items()
        ),
    ]
    failures = dict(union_all(result_dfs).collect())
    return CheckResults(model, failures.pop("rows"), failures)


def store_report(warehouse: Warehouse, results: Iterable[CheckResults]) -> None:
    """Overwrite the ``quality_report`` table with one row per executed check."""
    rows = [
        (r.model, name, count, count == 0)
        for r in results
        for name, count in r.failures.items()
    ]
    schema = "model string, check_name string, failures bigint, passed boolean"
    warehouse.replace(
        REPORT_TABLE, local_table(warehouse.spark, rows, schema).coalesce(1)
    )


def raise_on_failures(results: list[CheckResults]) -> None:
    if any(result.failed_checks for result in results):
        raise ChecksFailedError(results)
