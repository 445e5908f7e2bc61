"""Tests that merges produce the same tables regardless of feed batching, ordering, replays or interruptions."""

from __future__ import annotations

import pytest

from staygrid.incremental import queries, snapshots, tables
from staygrid.incremental.compaction import compact
from staygrid.models.listings import LISTING_LAYOUT
from staygrid.models.market import AS_OF
from staygrid.operators.flags import get_flags, collapse_flags
from staygrid.plans.build import Build, MergedUpdatesError
from staygrid.plans.lineage import MART, with_upstream
from staygrid.sources.tables import FEEDS, read_exports, read_table
from staygrid.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows, sorted_rows, parquet_row_counts
from tests.samples import at, day, raw, tiny_exports


def make_out_of_order_batches(spark, data_dir: str, feed: str) -> list:
    """Split a feed into two overlapping batches, ignoring arrival order."""
    feed_df = read_table(spark, data_dir, feed)
    return [
        feed_df.filter(f"pmod(hash(update_id), 3) != {excluded_bucket}")
        for excluded_bucket in (0, 1)
    ]


def folders(warehouse: Warehouse) -> dict:
    return {
        name: table.folders
        for name, table in Warehouse(warehouse.spark, warehouse.root).tables.items()
    }


def test_refresh_interrupted_before_mart_leaves_tables_unchanged(
    spark, warehouse, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    Build(warehouse, tiny_exports(spark), AS_OF).run()
    folders_before = folders(warehouse)
    monkeypatch.setattr(tables, "listings_daily_mart", interrupt)
    update = (
        1,
        1,
        day("2021-07-12"),
        "f",
        "9",
        1,
        1,
        1,
        at("2021-07-01"),
        at("2021-07-01"),
    )
    feeds = [
        raw(spark, feed, [update] if feed == "calendar_updates" else [])
        for feed in FEEDS
    ]
    with pytest.raises(InterruptedError):
        tables.refresh_mart(warehouse, *feeds)
    assert folders(warehouse) == folders_before


def test_calendar_upsert_rewrites_only_affected_month_and_skips_stale_updates(
    spark, warehouse
):
    def apply_update(update_id: int, price: int, updated_at: str) -> None:
        update = (
            update_id,
            1,
            day("2022-07-11"),
            None,
            "9",
            price,
            None,
            None,
            at(updated_at),
            at("2022-07-09"),
        )
        tables.upsert_calendar(warehouse, raw(spark, "calendar_updates", [update]))

    Build(warehouse, tiny_exports(spark), AS_OF).run(with_upstream("calendar_daily"))
    other_month_files = warehouse.read("calendar_daily", [202107]).inputFiles()
    apply_update(1, 200, "2022-07-02")
    folders_after_first_update = folders(warehouse)
    apply_update(2, 300, "2022-07-01")

    assert folders(warehouse) == folders_after_first_update
    assert warehouse.read("calendar_daily", [202107]).inputFiles() == other_month_files
    assert sorted_rows(
        warehouse.read("calendar_daily").filter("update_id IS NOT NULL")
    ) == [(1, day("2022-07-11"), None, 1, [9], 200, None, None, 1, at("2022-07-02"))]


def test_new_label_defaults_to_false_in_existing_rows_and_preserves_column_names(
    spark, warehouse
):
    sources = tiny_exports(spark, amenities_changelog=[(3, at("2021-01-01"), "[null]")])
    Build(warehouse, sources, AS_OF).run(with_upstream("amenities_wide"))
    existing_flags = get_flags(warehouse.read("amenities_wide"))
    update = (1, 4, at("2021-01-01"), '["(Lockbox)"]', at("2022-01-01"))
    tables.refresh_amenities(warehouse, raw(spark, "amenity_updates", [update]))

    wide_df = warehouse.read("amenities_wide")
    assert get_flags(wide_df)[:-1] == existing_flags
    assert sorted_rows(wide_df, "listing_id", "lockbox_1") == [
        (1, False),
        (1, False),
        (2, False),
        (3, None),
        (4, True),
    ]


def test_late_arriving_export_splits_existing_version(spark, warehouse):
    def apply_exports(*exports: tuple[int, str]) -> list:
        rows = [
            {
                "update_id": n,
                "id": 1,
                "exported_at": at(f"2022-01-0{n}"),
                "amenities": text,
            }
            for n, text in exports
        ]
        snapshots.snapshot_amenities(warehouse, raw(spark, "listing_updates", rows))
        versions = sorted_rows(warehouse.read(snapshots.VERSIONS_TABLE))
        return [
            (start.day, end and end.day, labels, count)
            for _, start, end, labels, count in versions
        ]

    assert apply_exports((1, '["B", "a"]'), (3, '["a", "b", "a"]'), (4, "None")) == [
        (1, None, ["a", "b"], 2)
    ]
    split_versions = [(1, 2, ["a", "b"], 1), (2, 3, [], 1), (3, None, ["a", "b"], 1)]
    assert apply_exports((2, "[]")) == split_versions
    assert apply_exports((2, "[]")) == split_versions


def test_updating_one_listing_writes_only_its_rows(spark, warehouse, small_dir):
    Build(warehouse, read_exports(spark, small_dir), AS_OF).run()
    mart_df = warehouse.read(MART.name)
    listing_id = mart_df.filter("wifi").selectExpr("min(listing_id)").first()[0]
    day_count = (
        mart_df.filter(f"listing_id = {listing_id}")
        .select("calendar_date")
        .distinct()
        .count()
    )
    counts_before = parquet_row_counts(warehouse.root)
    update = {
        "update_id": 1,
        "id": listing_id,
        "host_verifications": '["wifi"]',
        "exported_at": at("2022-01-01"),
    }
    tables.refresh_mart(
        warehouse,
        *(
            raw(spark, feed, [update] if feed == "listing_updates" else [])
            for feed in FEEDS
        ),
    )

    rows_written = sum(
        count
        for file, count in parquet_row_counts(warehouse.root).items()
        if file not in counts_before
    )
    assert day_count <= rows_written <= day_count + 10 < mart_df.count() / 20
    refreshed_df = warehouse.read(MART.name)
    other_listings_df = refreshed_df.filter(f"listing_id != {listing_id}")
    assert_same_rows(
        other_listings_df.drop("wifi_1"), mart_df.filter(f"listing_id != {listing_id}")
    )
    assert other_listings_df.filter(
        "wifi_1 IS DISTINCT FROM if(email IS NULL, NULL, false)"
    ).isEmpty()
    assert refreshed_df.filter("wifi_1").count() == day_count

    compact(warehouse, MART.name)
    assert_same_rows(warehouse.read(MART.name), refreshed_df)
    assert get_flags(warehouse.read(MART.name)) == get_flags(refreshed_df)


def test_rebuild_does_not_silently_discard_merged_updates(spark, warehouse):
    sources = tiny_exports(spark)
    history_models = with_upstream("amenity_history")
    Build(warehouse, sources, AS_OF).run(history_models)
    tables.merge_history(
        warehouse,
        raw(
            spark, "amenity_updates", [(1, 4, at("2021-01-01"), "[]", at("2022-01-01"))]
        ),
    )
    compact(warehouse, "amenity_history")
    with pytest.raises(MergedUpdatesError, match="amenity_history"):
        Build(warehouse, sources, AS_OF).run(history_models)
    assert warehouse.read("amenity_history").count() == 5
    Build(warehouse, sources, AS_OF, discard_updates=True).run(history_models)
    assert warehouse.read("amenity_history").count() == 4
