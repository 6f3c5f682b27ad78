"""Dated snapshots as versions with validity intervals, and the differences between two of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from quartercast.operators.relational import stack

SNAPSHOT = "snapshot_date"
VERSION_COLUMNS = (
    "valid_from",
    "valid_to",
    "opened_by",
    "closed_by",
    "changed_columns",
)


def _dates(snapshots: DataFrame) -> DataFrame:
    """One row with the sorted snapshot ``dates``, whose number the calendar bounds."""
    distinct = snapshots.select(SNAPSHOT).distinct()
    return distinct.select(F.sort_array(F.collect_list(SNAPSHOT)).alias("dates"))


def _changed(before: Column, after: Column, names: Sequence[str]) -> Column:
    """The sorted names of the fields in which two structs differ. Null equals only null."""
    marks = (
        F.when(~before[name].eqNullSafe(after[name]), name) for name in sorted(names)
    )
    return F.array_compact(F.array(*marks))


def versions(snapshots: DataFrame, key: str) -> DataFrame:
    """One row per run of consecutive snapshots that hold an entity unchanged.

    It has the entity's columns and the :data:`VERSION_COLUMNS`. ``valid_to`` is the first snapshot
    after the run, and null for a current version. A version is ``opened_by`` ``initial``,
    ``joined`` or ``changed``, and ``closed_by`` ``changed`` or ``left``. Whoever comes back after a
    gap has joined again. Repeated rows count once, so an entity has at most one row per date.
    """
    names = [name for name in snapshots.columns if name not in (key, SNAPSHOT)]
    day = F.col(SNAPSHOT)
    previous = F.col("previous_date")
    following = F.col("next_date")

    def with_neighbours(own: Column, number: Column) -> Column:
        before = F.get("dates", number - 1).alias("previous_date")
        return F.struct(
            own.alias(SNAPSHOT), before, F.get("dates", number + 1).alias("next_date")
        )

    calendar = _dates(snapshots).select(F.inline(F.transform("dates", with_neighbours)))
    history = Window.partitionBy(key).orderBy(day)
    state = F.col("state")
    rows = snapshots.distinct().select(key, day, F.struct(*names).alias("state"))
    seen = {
        "prior": F.when(
            F.lag(day).over(history) == previous, F.lag(state).over(history)
        ),
        "left_on": F.when(~F.lead(day).over(history).eqNullSafe(following), following),
    }
    changes = F.nullif(
        F.array_join(_changed(F.col("prior"), state, names), ","), F.lit("")
    )
    opened_by = (
        F.when(previous.isNull(), "initial")
        .when(F.col("prior").isNull(), "joined")
        .when(F.col("changed_columns").isNotNull(), "changed")
    )
    opens = F.col("opened_by").isNotNull()
    left_on = F.col("left_on")
    # Among the rows that open a version or precede a gap, a version ends with its own or the next.
    changes_next = left_on.isNull() & F.lead(opens).over(history)
    valid_to = F.when(changes_next, F.lead(day).over(history)).otherwise(
        F.coalesce(left_on, F.lead(left_on).over(history))
    )
    closed_by = F.when(changes_next, "changed").when(valid_to.isNotNull(), "left")
    return (
        rows.join(F.broadcast(calendar), SNAPSHOT)
        .withColumns(seen)
        .withColumn("changed_columns", F.when(F.col("prior").isNotNull(), changes))
        .withColumn("opened_by", opened_by)
        .filter(opens | left_on.isNotNull())
        .withColumns({"valid_from": day, "valid_to": valid_to, "closed_by": closed_by})
        .filter(opens)
        .select(key, "state.*", *VERSION_COLUMNS)
    )


def is_valid_on(day: Column) -> Column:
    """Whether a row of :func:`versions` is in force on a day."""
    return (F.col("valid_from") <= day) & F.coalesce(
        day < F.col("valid_to"), F.lit(True)
    )


def replay_faults(history: DataFrame, snapshots: DataFrame, key: str) -> DataFrame:
    """Each ``key`` and snapshot date at which replaying a history goes wrong, and the ``fault``.

    There are none exactly if the versions in force on each snapshot's date are its distinct rows,
    and no entity has two at once.
    """
    dated = history.withColumn("dates", _dates(snapshots).scalar())
    replayed = dated.withColumn(SNAPSHOT, F.explode(F.filter("dates", is_valid_on)))
    replayed = replayed.select(*snapshots.columns)
    wanted = snapshots.distinct()
    faults = {
        "surplus": replayed.exceptAll(wanted),
        "missing": wanted.exceptAll(replayed),
        "second": replayed.groupBy(key, SNAPSHOT).count().filter(F.col("count") > 1),
    }
    return stack(
        rows.select(key, SNAPSHOT, F.lit(fault).alias("fault"))
        for fault, rows in faults.items()
    )


def differences(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """What turns one table into another with the same columns, by a ``key`` that is never null.

    An entity that has ``joined`` or ``left`` gives one row. One that has ``changed`` gives a row
    per ``column_name``, with the ``old_value`` and ``new_value`` as text, or as JSON if nested.
    """
    names = [name for name in after.columns if name != key]

    def side(rows: DataFrame, alias: str) -> DataFrame:
        return rows.distinct().select(key, F.struct(*names).alias(alias))

    def shown(row: Column) -> Column:
        def text(name: str) -> Column:
            is_nested = isinstance(after.schema[name].dataType, StructType | ArrayType)
            return F.to_json(row[name]) if is_nested else row[name].cast("string")

        return F.coalesce(
            *(F.when(F.col("column_name") == name, text(name)) for name in names)
        )

    old, new = F.col("old"), F.col("new")
    change = (
        F.when(old.isNull(), "joined").when(new.isNull(), "left").otherwise("changed")
    )
    columns = F.explode_outer(F.when(change == "changed", _changed(old, new, names)))
    values = shown(old).alias("old_value"), shown(new).alias("new_value")
    return (
        side(before, "old")
        .join(side(after, "new"), key, "full")
        .filter(~old.eqNullSafe(new))
        .withColumn("column_name", columns)
        .select(key, change.alias("change"), "column_name", *values)
    )
