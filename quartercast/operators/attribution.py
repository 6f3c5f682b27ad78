"""Attribute rows to their owner and to every manager in the owner's reporting chain.

A row's ``chain`` is exploded into email addresses, which turns the membership test into an
equi-join. Top-level managers appear in nearly every chain, making them hot keys. To limit skew,
totals are pre-aggregated and the remaining rows are joined with ``relational.salted_join``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartercast.functions.chains import SEPARATOR, split_chain
from quartercast.operators.relational import salted_join, sum_by


def _explode_chain_emails(df: DataFrame, separator: str) -> DataFrame:
    return df.withColumn("email", F.explode(split_chain("chain", separator)))


def attribute_to_chain(
    df: DataFrame, members: DataFrame, id_column: str, separator: str = SEPARATOR
) -> DataFrame:
    """Join each row to every member whose ``email`` exactly matches an entry in its ``chain``.

    ``id_column`` identifies a row and salts the join, distributing a manager's rows across tasks.
    """
    return salted_join(
        _explode_chain_emails(df, separator), members, "email", [id_column]
    )


def sum_by_member(
    df: DataFrame,
    members: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    separator: str = SEPARATOR,
) -> DataFrame:
    """Sum ``measures`` per member and ``keys`` over the rows whose chain includes the member.

    Rows are aggregated by chain before the explode and by email before the join, so a top-level
    manager enters the join with one row per key. Managers get their organisation's total, so
    summing across members double-counts rows.
    """
    chain_totals = sum_by(df, ["chain", *keys], measures)
    email_totals = sum_by(
        _explode_chain_emails(chain_totals, separator), ["email", *keys], measures
    )
    return salted_join(email_totals, members, "email", keys)


def sum_by_account_member(
    df: DataFrame,
    account_members: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Sum like :func:`sum_by_member`, but per account and for selected members (usually the owner).

    ``account_members`` has ``account_id``, ``user_id`` and ``email`` columns. Each account's
    selected members are joined as a single array, which avoids fanning out to other managers.
    """
    members = F.collect_set(F.struct("user_id", "email")).alias("members")
    members_in_chain = F.filter(
        "members", lambda member: F.array_contains("entries", member["email"])
    )
    attributed = (
        sum_by(df, ["account_id", "chain", *keys], measures)
        .join(account_members.groupBy("account_id").agg(members), "account_id")
        .withColumn("entries", split_chain())
        .withColumn("user_id", F.explode(members_in_chain["user_id"]))
    )
    return sum_by(attributed, ["user_id", "account_id", *keys], measures)


def attribute_by_substring(
    df: DataFrame, members: DataFrame, id_column: str = "deal_id"
) -> DataFrame:
    """Join each row to every member whose ``email`` is a substring of its ``chain``.

    This looser rule also matches ``ann@example.com`` in ``joann@example.com``; ``is_exact`` is
    false for such matches. To avoid a cross join of emails and chains, each distinct entry is
    exploded into all substrings with the length of some email, and those are equi-joined.
    """
    members_with_email = members.filter(F.col("email") != "")
    spans_entries = F.col("email").contains(SEPARATOR)
    # Include the full chain along with its entries, to match emails that contain the separator.
    parts = F.array_distinct(
        F.array_append(F.split("chain", SEPARATOR), F.col("chain"))
    )
    chain_parts = df.select("chain").distinct().withColumn("part", F.explode(parts))

    def get_email_lengths(condition: Column) -> Column:
        return members_with_email.select(
            F.collect_set(F.when(condition, F.length("email")))
        ).scalar()

    is_whole_chain = F.col("part").contains(SEPARATOR)
    widths = F.when(is_whole_chain, get_email_lengths(spans_entries)).otherwise(
        get_email_lengths(~spans_entries)
    )
    last_start = F.length("part") - F.col("width") + 1
    substrings = (
        chain_parts.select("part")
        .distinct()
        .withColumn("widths", widths)
        .withColumn("width", F.explode("widths"))
        .filter(last_start >= 1)
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .select("part", F.substr("part", "start", "width").alias("email"))
    )
    part_matches = salted_join(substrings, members_with_email, "email", ["part"])
    chain_matches = (
        salted_join(chain_parts, part_matches, "part", ["chain"])
        .drop("part")
        .distinct()
    )
    is_exact = F.array_contains(split_chain(), F.col("email"))
    return salted_join(
        df, chain_matches.withColumn("is_exact", is_exact), "chain", [id_column]
    )
