"""Point-in-time (as-of) join."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starwright.operators.frames import union_all
from starwright.operators.ordered import last_non_null, with_window_functions


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    key: str,
    event_order: tuple[str, str],
    state_order: tuple[str, str],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Left join each event to the latest state for its key at or before the event time.

    ``event_order`` and ``state_order`` each name a timestamp column and a unique id column. Ties between
    states go to the highest id, and a state with a null timestamp is valid from the beginning. Both sides
    are unioned and sorted to avoid an events-by-states join. For ``sized_by``, see ``with_window_functions``.
    """

    def build_sort_exprs(side: int, order: tuple[str, str]) -> list[str]:
        return [f"{order[0]} AS _time", f"{side} AS _side", f"{order[1]} AS _id"]

    state_columns = ", ".join(
        f"`{column}`" for column in states.columns if column != key
    )
    timeline = union_all(
        [
            events.selectExpr("*", *build_sort_exprs(1, event_order)),
            states.dropna(subset=key).selectExpr(
                key,
                f"struct({state_columns}) AS _state",
                *build_sort_exprs(0, state_order),
            ),
        ]
    )
    filled = with_window_functions(
        timeline,
        [key],
        ["_time", "_side", "_id"],
        {"_known": last_non_null("_state")},
        sized_by,
    )
    return filled.where("_side = 1").select(*events.columns, "_known.*")
