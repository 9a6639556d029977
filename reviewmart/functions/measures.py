"""Review measures and the two percentage calculations used in reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    count,
    count_if,
    expr,
    lit,
    nullifzero,
    try_divide,
)

from reviewmart.schemas import UNKNOWN_GAME


def was_edited() -> Column:
    """Return whether a review's update time differs from its creation time, in either direction."""
    return expr("timestamp_updated != timestamp_created")


def recent_playtime_percent() -> Column:
    """Return the percentage of an author's playtime logged in the last two weeks."""
    return _percent_of_playtime("author_playtime_last_two_weeks")


def post_review_playtime_percent() -> Column:
    """Return the percentage of an author's playtime logged after the review. It can be negative."""
    return _percent_of_playtime("author_playtime_forever - author_playtime_at_review")


def _percent_of_playtime(minutes_sql: str) -> Column:
    """Return minutes as a percentage of total playtime, unrounded and uncapped, or 0 if the total is not positive."""
    return expr(
        f"IF(author_playtime_forever > 0, ({minutes_sql}) / author_playtime_forever * 100, 0D)"
    )


def is_purchased() -> Column:
    """Return whether the game was purchased on Steam and not received for free."""
    return expr("steam_purchase AND NOT received_for_free")


def is_free_copy() -> Column:
    """Return whether the game was received for free and not purchased on Steam."""
    return expr("received_for_free AND NOT steam_purchase")


def game_name() -> Column:
    """Return ``name`` from an outer join with the catalog, or the placeholder for unmatched rows."""
    return coalesce("name", lit(UNKNOWN_GAME))


def fraction_where(condition: Column | str) -> Column:
    """Return an aggregate for the fraction of a group's rows, from 0 to 1, that satisfy the condition."""
    return count_if(condition) / count("*")


def float_percent(numerator: Column, denominator: Column) -> Column:
    """Compute a percentage in double precision, then round to two decimals: 23 of 160 is 14.37."""
    return F.round(try_divide(numerator, denominator) * 100, 2)


def exact_percent(numerator: Column, denominator: Column) -> Column:
    """Compute an exact percentage, rounded half up to two decimals: 23 of 160 is 14.38. Null on division by zero."""
    return (
        call_function(
            "div", numerator * 20_000 + denominator, nullifzero(denominator) * 2
        )
        / 100
    )
