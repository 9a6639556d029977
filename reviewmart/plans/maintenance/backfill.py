"""Backfill the warehouse for games that arrive in the catalog after their reviews were loaded."""

from pyspark.sql import DataFrame

from reviewmart.operators.joins import lookup
from reviewmart.plans.load import dimensions
from reviewmart.plans.load.build import extend_dimensions
from reviewmart.plans.load.cleaning import build_catalog_entries
from reviewmart.plans.load.facts import build_playtime_facts
from reviewmart.plans.load.warehouse import CATALOG_ENTRIES, LOADED_REVIEWS, Warehouse
from reviewmart.schemas import ROW_NO
from reviewmart.sources.scratch import materialize


def backfill_late_games(changes: DataFrame, location: str) -> DataFrame:
    """Backfill the games in ``changes`` that have no stored catalog entry and return the new playtime facts.

    A late-arriving game's first complete row becomes its catalog entry. Its name replaces ``Unknown``, its list
    attributes extend the dimensions, and the playtime facts skipped by the load are added. Existing ids are preserved.
    The backfill is idempotent: once the game has an entry, a rerun adds nothing.
    """
    warehouse = Warehouse(changes.sparkSession, location)
    incoming_entries = build_catalog_entries(changes)
    late_entries = warehouse.append(
        CATALOG_ENTRIES,
        incoming_entries.join(warehouse.read(CATALOG_ENTRIES), "app_id", "left_anti"),
    )
    loaded_reviews = warehouse.read(LOADED_REVIEWS).drop("fingerprint")
    reviews = materialize(
        lookup(
            loaded_reviews,
            late_entries.select("app_id"),
            ["app_id"],
            "left_semi",
            spread_by=ROW_NO,
            stored=True,
        )
    )

    late_names = late_entries.selectExpr("app_id AS steam_id", "name AS late_name")
    games = warehouse.read("dim_game").join(late_names, "steam_id", "left")
    warehouse.replace(
        "dim_game",
        games.selectExpr("id", "steam_id", "coalesce(late_name, name) AS name"),
    )
    first_reviews = materialize(
        dimensions.get_first_game_reviews(reviews, late_entries)
    )
    extend_dimensions(
        warehouse, dimensions.catalog_dependent_members(first_reviews), reviews
    )

    new_facts = warehouse.append(
        "fact_playtime", build_playtime_facts(reviews, late_entries, warehouse.star())
    )
    warehouse.commit()
    return new_facts
