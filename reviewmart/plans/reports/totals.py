"""Aggregates used by the reports, computed from a persisted warehouse or directly from the exports.

Both sources give the same results. The warehouse is cheaper once it is loaded; the exports can serve
a single query without building eight dimensions first.
"""

from calendar import timegm
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, count_if, expr, lit, month

from reviewmart.functions.lists import first_item
from reviewmart.functions.measures import (
    game_name,
    is_free_copy,
    is_purchased,
    post_review_playtime_percent,
)
from reviewmart.functions.times import utc_date, utc_year
from reviewmart.operators.joins import lookup, materialize_if_large
from reviewmart.operators.membership import prefilter_history
from reviewmart.operators.ordered import number_rows, quantile_blocks
from reviewmart.plans.inputs import InputTables
from reviewmart.plans.load.cleaning import clean_reviews
from reviewmart.plans.load.dimensions import LIST_COLUMNS
from reviewmart.plans.load.warehouse import Warehouse
from reviewmart.schemas import ROW_NO, UNKNOWN_GAME
from reviewmart.sources.scratch import materialize


class Totals(Protocol):
    """The aggregates a report source must provide. ``recommended`` is always a review count."""

    def playtime_by(self, dimension: str) -> DataFrame:
        """Return ``name``, total ``playtime`` and ``reviews`` per first ``developer``, ``category`` or ``genre``."""

    def verdicts_by_language(self) -> DataFrame:
        """Return the ``reviews`` and ``recommended`` counts per ``language``."""

    def votes(self) -> DataFrame:
        """Return ``votes_helpful`` and ``votes_funny`` for every review."""

    def matched_games(self) -> DataFrame:
        """Return aggregates for each reviewed game with a catalog entry.

        Includes ``id``, ``name``, ``reviews``, ``recommended``, ``purchased``, ``free`` and the mean
        ``played_after`` percentage.
        """

    def reviews_by_year(self) -> DataFrame:
        """Return the ``reviews`` count per ``year``."""

    def reviews_by_game_and_year(self) -> DataFrame:
        """Return the ``reviews`` count per game ``name`` and ``year``."""

    def game_verdicts_by_month(self, game: str, year: int) -> DataFrame:
        """Return ``name``, ``year``, ``month``, ``reviews`` and ``recommended`` for one game name and year."""


def _recommendation_aggregates() -> list[Column]:
    return [expr("count(*) AS reviews"), expr("count_if(recommended) AS recommended")]


def _sum_aggregates(*columns: str) -> list[Column]:
    return [expr(f"sum({column}) AS {column}") for column in columns]


class WarehouseTotals(Totals):
    """Totals from the fact tables, pre-aggregated by key before dimension joins where that is cheaper."""

    def __init__(self, warehouse: Warehouse):
        self._table = warehouse.read_with_layout

    def _dimension(self, dimension: str, *columns: str) -> DataFrame:
        return self._table(f"dim_{dimension}").selectExpr(
            f"id AS {dimension}_id", *columns
        )

    def playtime_by(self, dimension: str) -> DataFrame:
        aggregates = [
            expr("sum(playtime_forever) AS playtime"),
            expr("count(*) AS reviews"),
        ]
        per_member = (
            self._table("fact_playtime").groupBy(f"{dimension}_id").agg(*aggregates)
        )
        return per_member.join(self._dimension(dimension, "name"), f"{dimension}_id")

    def verdicts_by_language(self) -> DataFrame:
        per_language = (
            self._table("fact_review")
            .groupBy("language_id")
            .agg(*_recommendation_aggregates())
        )
        return per_language.join(
            self._dimension("language", "name AS language"), "language_id"
        )

    def votes(self) -> DataFrame:
        return self._table("fact_review")

    def matched_games(self) -> DataFrame:
        join_key = "method_of_acquisition_id"
        acquisition_methods = self._table("dim_acquisition").withColumnRenamed(
            "id", join_key
        )
        # Safe to broadcast: three boolean flags give at most eight rows.
        playtime_with_flags = self._table("fact_playtime").join(
            broadcast(acquisition_methods), join_key
        )
        playtime_stats = playtime_with_flags.groupBy("game_id").agg(
            count_if(is_purchased()).alias("purchased"),
            count_if(is_free_copy()).alias("free"),
            avg("percentage_played_after_review").alias("played_after"),
        )
        review_counts = (
            self._table("fact_review")
            .groupBy("game_id")
            .agg(*_recommendation_aggregates())
        )
        games = self._dimension("game", "name")
        return (
            playtime_stats.join(review_counts, "game_id")
            .join(games, "game_id")
            .withColumnRenamed("game_id", "id")
        )

    def reviews_by_year(self) -> DataFrame:
        return (
            self._table("fact_review").groupBy("year").agg(count("*").alias("reviews"))
        )

    def reviews_by_game_and_year(self) -> DataFrame:
        per_game = (
            self._table("fact_review")
            .groupBy("game_id", "year")
            .agg(count("*").alias("reviews"))
        )
        return (
            per_game.join(self._dimension("game", "name"), "game_id")
            .groupBy("name", "year")
            .agg(*_sum_aggregates("reviews"))
        )

    def game_verdicts_by_month(self, game: str, year: int) -> DataFrame:
        games = self._dimension("game", "name").filter(col("name") == game)
        facts = prefilter_history(
            self._table("fact_review").filter(col("year") == year), games, "game_id"
        )
        monthly_counts = (
            facts.groupBy("game_id", "year", "month")
            .agg(*_recommendation_aggregates())
            .join(games, "game_id")
        )
        return monthly_counts.groupBy("name", "year", "month").agg(
            *_sum_aggregates("reviews", "recommended")
        )


class ExportTotals(Totals):
    """Totals from the clean reviews, pre-aggregated by game before the catalog join."""

    def __init__(self, data: InputTables):
        self._data = data

    def playtime_by(self, dimension: str) -> DataFrame:
        aggregates = [
            expr("sum(author_playtime_forever) AS playtime"),
            expr("count(*) AS reviews"),
        ]
        per_game = (
            self._data.reviews.groupBy("app_id")
            .agg(*aggregates)
            .join(self._data.entries, "app_id")
        )
        return per_game.groupBy(first_item(LIST_COLUMNS[dimension]).alias("name")).agg(
            *_sum_aggregates("playtime", "reviews")
        )

    def verdicts_by_language(self) -> DataFrame:
        return self._data.reviews.groupBy("language").agg(*_recommendation_aggregates())

    def votes(self) -> DataFrame:
        return self._data.reviews

    def matched_games(self) -> DataFrame:
        per_game = self._data.reviews.groupBy("app_id").agg(
            F.min(ROW_NO).alias(ROW_NO),
            *_recommendation_aggregates(),
            count_if(is_purchased()).alias("purchased"),
            count_if(is_free_copy()).alias("free"),
            avg(post_review_playtime_percent()).alias("played_after"),
        )
        # Games with no catalog entry also consume a surrogate key, so assign keys before the join drops them.
        blocks = quantile_blocks(self._data.raw_reviews, ROW_NO)
        numbered = number_rows(
            materialize(per_game) if blocks else per_game,
            "place",
            order=[ROW_NO],
            blocks=blocks,
        )
        return numbered.withColumn("id", col("place") + 1).join(
            self._data.entries, "app_id"
        )

    def reviews_by_year(self) -> DataFrame:
        grouped_by_year = self._data.reviews.groupBy(
            utc_year("timestamp_created").alias("year")
        )
        return grouped_by_year.agg(count("*").alias("reviews"))

    def reviews_by_game_and_year(self) -> DataFrame:
        per_game = self._data.reviews.groupBy(
            "app_id", utc_year("timestamp_created").alias("year")
        ).count()
        with_catalog = per_game.join(self._data.entries, "app_id", "left")
        return with_catalog.groupBy(game_name().alias("name"), "year").agg(
            F.sum("count").alias("reviews")
        )

    def game_verdicts_by_month(self, game: str, year: int) -> DataFrame:
        created_date = utc_date("timestamp_created")
        date_parts = [
            F.year(created_date).alias("year"),
            month(created_date).alias("month"),
        ]
        return (
            self._reviews_of(game, year)
            .groupBy(lit(game).alias("name"), *date_parts)
            .agg(*_recommendation_aggregates())
        )

    def _reviews_of(self, game: str, year: int) -> DataFrame:
        """Return the clean reviews for one game name and year.

        The year filter is pushed down to the scan and the game filter runs before deduplication,
        so rows for other years and games are not shuffled.
        """
        start, end = (
            timegm((boundary_year, 1, 1, 0, 0, 0)) for boundary_year in (year, year + 1)
        )
        year_reviews = self._data.complete_reviews.filter(
            f"timestamp_created >= {start} AND timestamp_created < {end}"
        )
        if game == UNKNOWN_GAME:
            name_filter = col("name") != game
            join_type = "left_anti"
        else:
            name_filter = col("name") == game
            join_type = "left_semi"
        app_ids = materialize_if_large(
            self._data.entries.filter(name_filter).select("app_id")
        )
        return clean_reviews(
            lookup(
                year_reviews,
                app_ids,
                ["app_id"],
                join_type,
                spread_by=ROW_NO,
                stored=True,
            )
        )
