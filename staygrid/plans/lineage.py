"""Dependencies and materialization settings for the twelve models."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from staygrid.models import amenities, calendar, listings, mart
from staygrid.sources.layout import Layout


@dataclass(frozen=True)
class Model:
    """A model definition, published as a table if it has a ``layout`` and as a view otherwise.

    ``define`` receives ``inputs`` as positional arguments and ``settings`` as keyword arguments.
    """

    define: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    layout: Layout | None = None
    settings: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return self.define.__name__

    @property
    def stored_as(self) -> str:
        return "table" if self.layout else "view"


# Three independent dependency chains, each listed in build order.
MODEL_CHAINS = (
    (
        Model(calendar.calendar_clean, ("listing_calendar",), settings=("strict",)),
        Model(calendar.calendar_daily, ("calendar_clean",), calendar.DAILY_LAYOUT),
    ),
    (
        Model(
            amenities.amenity_changes_clean,
            ("amenities_changelog",),
            settings=("strict",),
        ),
        Model(
            amenities.amenity_history,
            ("amenity_changes_clean",),
            amenities.HISTORY_LAYOUT,
            ("as_of",),
        ),
        Model(amenities.amenities_long, ("amenity_history",)),
        Model(amenities.amenities_standardized, ("amenities_long",)),
        Model(
            amenities.amenities_wide,
            ("amenities_standardized",),
            listings.LISTING_LAYOUT,
            ("max_flags",),
        ),
    ),
    (
        Model(listings.listings_clean, ("listings",), settings=("strict",)),
        Model(listings.verifications_long, ("listings_clean",)),
        Model(
            listings.verifications_wide,
            ("verifications_long",),
            listings.LISTING_LAYOUT,
            ("max_flags",),
        ),
        Model(
            listings.listing_dimension,
            ("listings_clean", "verifications_wide"),
            listings.DIMENSION_LAYOUT,
        ),
    ),
)
MART = Model(
    mart.listings_daily_mart,
    ("calendar_daily", "listing_dimension", "amenities_wide"),
    mart.MART_LAYOUT,
)

MODELS = {model.name: model for chain in (*MODEL_CHAINS, (MART,)) for model in chain}
TABLES = tuple(name for name, model in MODELS.items() if model.layout)


def with_upstream(name: str) -> set[str]:
    """Return the names of a model and all its upstream models."""
    parents = (input_name for input_name in MODELS[name].inputs if input_name in MODELS)
    return {name}.union(*map(with_upstream, parents))


def with_downstream(name: str) -> set[str]:
    """Return the names of a model and all its downstream models."""
    return {MODELS[name].name} | {
        other for other in MODELS if name in with_upstream(other)
    }
