"""Change history of records across appended snapshots.

Exact copies are removed first with a partial aggregate, so each key's
ordered history holds only distinct versions, one per snapshot that changed
it; the per-key windows below then sort a handful of rows per key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import calendar_year, null_unless_in, sunday_week, utc_date
from ledgerline.operators import latest_per_key
from ledgerline.operators.sequence import POSITION, sequence_within_groups
from ledgerline.schemas import BY_NAME, EXTRACTION_DATE, SUBSCRIPTION_STATUSES, SUBSCRIPTIONS


def _history(raw: DataFrame, key: str) -> DataFrame:
    return raw.where(F.col(key).isNotNull() & F.col(EXTRACTION_DATE).isNotNull()).dropDuplicates()


def _with_previous(versions: DataFrame, key: str, tracked: list[str], carry: list[str]) -> DataFrame:
    """Versions in (stamp, tracked columns) order, NULL first, with the
    previous version's ``carry`` values and the position within the key."""
    order = [F.col(c).asc_nulls_first() for c in [EXTRACTION_DATE, *tracked]]
    return sequence_within_groups(versions, [key], order, carry=carry)


def subscription_change_log(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each version that differs from the one before it, with the names of
    the changed columns and the old and new raw status."""
    key = SUBSCRIPTIONS.key
    tracked = list(columns or SUBSCRIPTIONS.version_columns)
    carry = tracked if "status" in tracked else [*tracked, "status"]
    ordered = _with_previous(_history(raw, key), key, tracked, carry)
    changed = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_prev_{c}")), F.lit(c)) for c in tracked]),
        lambda name: name.isNotNull(),
    )
    return (
        ordered.where(F.col(POSITION) > 1)
        .withColumn("changed_columns", changed)
        .where(F.size("changed_columns") > 0)
        .select(
            key,
            EXTRACTION_DATE,
            "changed_columns",
            F.col("_prev_status").alias("old_status"),
            F.col("status").alias("new_status"),
        )
    )


def subscription_history_scd2(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Validity intervals of each subscription's distinct consecutive states.

    Two ordered passes: the first finds where a run of equal states starts,
    the second (in reverse order) gives each run the start of the next one.
    """
    key = SUBSCRIPTIONS.key
    tracked = list(columns or SUBSCRIPTIONS.version_columns)
    ordered = _with_previous(_history(raw, key), key, tracked, tracked)
    same_as_prev = F.lit(True)
    for c in tracked:
        same_as_prev = same_as_prev & F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
    runs = ordered.where((F.col(POSITION) == 1) | ~same_as_prev).select(
        key, *tracked, F.col(EXTRACTION_DATE).alias("valid_from")
    )
    backwards = [F.col(c).desc_nulls_last() for c in ["valid_from", *tracked]]
    linked = sequence_within_groups(runs, [key], backwards, carry=["valid_from"])
    return linked.select(
        key,
        *tracked,
        "valid_from",
        F.col("_prev_valid_from").alias("valid_to"),
        F.col("_prev_valid_from").isNull().alias("is_current"),
    )


def snapshot_diff_subscriptions(raw: DataFrame) -> DataFrame:
    """Subscriptions added, removed or changed between the two latest
    snapshot days (UTC days of ``extraction_date``)."""
    key = SUBSCRIPTIONS.key
    tracked = SUBSCRIPTIONS.version_columns
    dated = raw.where(F.col(key).isNotNull() & F.col(EXTRACTION_DATE).isNotNull()).withColumn(
        "_day", utc_date(EXTRACTION_DATE)
    )
    newest = dated.select(F.max("_day")).scalar()
    previous = dated.where(F.col("_day") < newest).select(F.max("_day")).scalar()
    two_days = dated.where((F.col("_day") == newest) | (F.col("_day") == previous))
    states = latest_per_key(two_days, [key, "_day"], tie_break=tracked)
    state = F.struct(*tracked)
    paired = states.groupBy(key).agg(
        F.max(F.when(F.col("_day") == previous, state)).alias("_before"),
        F.max(F.when(F.col("_day") == newest, state)).alias("_after"),
        F.max(F.when(F.col("_day") == previous, F.lit(True))).alias("_in_before"),
        F.max(F.when(F.col("_day") == newest, F.lit(True))).alias("_in_after"),
    )
    change = (
        F.when(F.col("_in_after") & F.col("_in_before").isNull(), F.lit("added"))
        .when(F.col("_in_before") & F.col("_in_after").isNull(), F.lit("removed"))
        .when(~F.col("_before").eqNullSafe(F.col("_after")), F.lit("changed"))
    )
    return paired.select(key, change.alias("change")).where(F.col("change").isNotNull())


def source_deletions(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Keys that the newest snapshot day of their table no longer holds."""
    frames = []
    for name, df in raw.items():
        key = BY_NAME[name].key
        dated = df.where(F.col(key).isNotNull() & F.col(EXTRACTION_DATE).isNotNull())
        newest_day = dated.select(F.max(utc_date(EXTRACTION_DATE))).scalar()
        per_key = dated.groupBy(key).agg(F.max(EXTRACTION_DATE).alias("last_seen"))
        frames.append(
            per_key.where(utc_date("last_seen") < newest_day).select(
                F.lit(name).alias("table_name"), F.col(key).alias("record_id"), "last_seen"
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def status_transitions_weekly(raw: DataFrame) -> DataFrame:
    """Observed status changes per week: churn events, not start cohorts.

    Consecutive distinct versions of each subscription (as in the change
    log) are compared on their validated status; a change counts in the
    calendar year and Sunday-started week of the UTC day of the snapshot
    that first shows it. Statuses are compared without case and surrounding
    spaces, so a respelling such as 'Active' to 'active' is not a transition.
    Others count as unknown (NULL), and a move from or to an unknown status
    is one. Newest week first.
    """
    key = SUBSCRIPTIONS.key
    tracked = SUBSCRIPTIONS.version_columns
    versions = _history(raw, key).withColumn("_valid_status", null_unless_in(F.lower(F.trim("status")), SUBSCRIPTION_STATUSES))
    ordered = _with_previous(versions, key, tracked, ["_valid_status"])
    steps = ordered.where(
        (F.col(POSITION) > 1) & ~F.col("_prev__valid_status").eqNullSafe(F.col("_valid_status"))
    ).select(EXTRACTION_DATE, F.col("_prev__valid_status").alias("old_status"), F.col("_valid_status").alias("new_status"))
    day = utc_date(EXTRACTION_DATE)
    return (
        steps.groupBy(calendar_year(day).alias("year"), sunday_week(day).alias("week"), "old_status", "new_status")
        .agg(F.count(F.lit(1)).alias("transitions"))
        .orderBy(F.col("year").desc(), F.col("week").desc(), "old_status", "new_status")
    )
