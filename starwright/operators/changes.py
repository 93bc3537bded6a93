"""Change detection, upserts, type 2 history and running totals. Applying a batch twice changes nothing."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, when

from starwright.functions.columns import any_of
from starwright.functions.dates import local_time
from starwright.functions.measures import or_zero
from starwright.functions.text import text_key
from starwright.model.specs import TableSpec
from starwright.operators.frames import default_of
from starwright.operators.grouping import last_per_key
from starwright.operators.ordered import following, preceding, running_sum, with_windows

# The labels of a new and of a changed row.
NEW = "NUEVO"
CHANGED = "ACTUALIZADO"

# How a stored table can depart from the expected rows.
MISSING = "missing"
SURPLUS = "surplus"
DIFFERENT = "different"


def detect_changes(
    snapshot: DataFrame,
    stored: DataFrame,
    key: str,
    tracked: Sequence[str],
    exact: bool = True,
    carry: Sequence[str] = (),
) -> DataFrame:
    """The snapshot's rows that are new or differ from the stored ones, with their ``change_type``.

    Exactly compared, null equals only null. Otherwise case and trailing spaces don't count, nor does a
    change to or from null. Deletions aren't seen. ``carry`` names stored columns to bring along.
    """
    types = dict(snapshot.dtypes)

    def differs(column: str) -> Column:
        new = col(column)
        old = col(f"_stored.{column}")
        if exact:
            return ~new.eqNullSafe(old)
        return (
            text_key(new) != text_key(old) if types[column] == "string" else new != old
        )

    change_type = when(isnull("_stored"), NEW).when(
        any_of(map(differs, tracked)), CHANGED
    )
    return (
        snapshot.join(
            stored.select(key, *carry, struct(*tracked).alias("_stored")), key, "left"
        )
        .select(*snapshot.columns, *carry, change_type.alias("change_type"))
        .where("change_type IS NOT NULL")
    )


def changed_members(
    members: DataFrame, stored: DataFrame, spec: TableSpec, at: datetime
) -> DataFrame:
    """The whole rows of the members that are new or differ in a given column. Their other columns are kept."""
    (key,) = spec.key
    tracked = [column for column in members.columns if column != key]
    others = [field for field in spec.fields if field.name not in (key, *tracked)]
    changes = detect_changes(
        members, stored, key, tracked, carry=[field.name for field in others]
    )
    known = col("change_type") == CHANGED
    kept = {
        field.name: when(known, col(field.name)).otherwise(default_of(field, at))
        for field in others
    }
    return changes.withColumns(kept | {"modified_at": when(known, local_time(at))}).to(
        spec.schema
    )


def differences(
    expected: DataFrame, stored: DataFrame, key: Sequence[str], compared: Sequence[str]
) -> DataFrame:
    """Each key with an ``issue``, and its whole ``expected`` and ``stored`` rows. Null equals only null."""
    expected = expected.select(*key, struct("*").alias("expected"))
    stored = stored.select(*key, struct("*").alias("stored"))
    differs = any_of(
        expr(f"expected.{column} IS DISTINCT FROM stored.{column}")
        for column in compared
    )
    issue = (
        when(isnull("stored"), MISSING)
        .when(isnull("expected"), SURPLUS)
        .when(differs, DIFFERENT)
    )
    return (
        expected.join(stored, list(key), "full")
        .withColumn("issue", issue)
        .where("issue IS NOT NULL")
    )


def apply_increment(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Upsert: the batch's rows in place of the stored rows with their keys."""
    return stored.join(batch.select(key), key, "left_anti").unionByName(
        batch.select(*stored.columns)
    )


def first_versions(members: DataFrame) -> DataFrame:
    """Start a type 2 history in which every member has held since the beginning."""
    no_time = "CAST(NULL AS timestamp_ntz)"
    return members.selectExpr(
        "*",
        "1 AS version_no",
        f"{no_time} AS valid_from",
        f"{no_time} AS valid_to",
        "true AS is_current",
    )


def next_versions(
    history: DataFrame,
    snapshot: DataFrame,
    key: str,
    tracked: Sequence[str],
    at: datetime,
) -> DataFrame:
    """The versions that a snapshot opens at time ``at``: one per member that is new or has changed."""
    changed = detect_changes(
        snapshot, history.where("is_current"), key, tracked, carry=["version_no"]
    )
    return changed.drop("change_type").withColumns(
        {
            "version_no": or_zero("version_no") + 1,
            "valid_from": local_time(at),
            "valid_to": lit(None).cast("timestamp_ntz"),
            "is_current": lit(True),
        }
    )


def scd2_merge(history: DataFrame, opened: DataFrame, key: str) -> DataFrame:
    """Add ``next_versions`` to a history, closing each one's predecessor at the time it starts."""
    successors = opened.selectExpr(
        key, "version_no AS _next_no", "valid_from AS _next_from"
    )
    return (
        history.join(successors, key, "left")
        .where("version_no IS DISTINCT FROM _next_no")
        .withColumn("valid_to", coalesce("valid_to", "_next_from"))
        .withColumn("is_current", isnull("valid_to"))
        .drop("_next_no", "_next_from")
        .unionByName(opened)
    )


def history_from_states(
    states: DataFrame, key: str, tracked: Sequence[str], time: str, sequence: str
) -> DataFrame:
    """Type 2 history from a log of whole-row states, whatever order they arrived in.

    A state without a time is the member's first. Of states at one instant the highest ``sequence``
    counts, and a state equal to the one before it opens no version.
    """
    log = states.select(
        key,
        col(time).alias("valid_from"),
        struct(sequence).alias("_sequence"),
        struct(*tracked).alias("_state"),
    )
    instants = last_per_key(log, [key, "valid_from"], ["_sequence"]).drop("_sequence")
    compared = with_windows(
        instants, [key], ["valid_from"], {"_before": preceding("_state")}, states
    )
    versions = compared.where("_state IS DISTINCT FROM _before").drop("_before")
    numbering = {"version_no": running_sum(lit(1)), "valid_to": following("valid_from")}
    return with_windows(versions, [key], ["valid_from"], numbering, states).selectExpr(
        key,
        "int(version_no) AS version_no",
        "_state.*",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def accumulate(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], batch_no: int
) -> DataFrame:
    """Add a batch's totals, one row per key, to the stored ones. Null totals are skipped as in a sum.

    Each stored row remembers its ``last_batch`` and, in ``earlier``, its totals without that batch. A
    replayed batch therefore replaces its own share, even if only some partitions took it the first time.
    """
    measures = [column for column in batch.columns if column not in keys]
    # Packed into a struct, null keys match each other.
    packed = struct(*keys).alias("_key")
    joined = stored.select(packed, "*").join(
        batch.select(packed, struct(*measures).alias("_added")), "_key", "full"
    )
    takes_batch = expr(
        f"_added IS NOT NULL AND (last_batch IS NULL OR last_batch <= {batch_no})"
    )
    earlier = when(col("last_batch") == batch_no, col("earlier")).otherwise(
        struct(*measures)
    )

    updated = {"earlier": earlier, "last_batch": lit(batch_no)}
    for measure in measures:
        old = earlier[measure]
        added = col("_added")[measure]
        updated[measure] = coalesce(old + added, old, added)
    return joined.select(
        "_key.*",
        *(
            when(takes_batch, value).otherwise(col(name)).alias(name)
            for name, value in updated.items()
        ),
    )
