"""Graph algorithms for the management hierarchy and for parents linked by shared account names.

In both, the number of iterations is logarithmic in the longest path. Each iteration is
checkpointed, so losing an executor only recomputes part of one iteration. Joins are salted to
spread high-degree nodes, such as a top-level manager, across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartercast.functions.chains import split_chain
from quartercast.operators.relational import salted_join, selective_salted_join
from quartercast.operators.snapshots import get_latest_snapshot
from quartercast.sources.scratch import CheckpointScope, materialize


def build_management_closure(employees: DataFrame) -> DataFrame:
    """Compute the reflexive transitive closure of the ``manager_id`` hierarchy.

    ``employees`` has one row per ``user_id``. The result has the ``lead_id`` and ``lead_email`` of
    each ancestor, including the employee, and the shortest distance to them as ``steps_up``. Each
    iteration doubles every incomplete path by appending the known path of its last node, and writes
    only the new pairs. A path is complete once it has no ancestor at the current maximum depth,
    which also guarantees termination on cycles.
    """
    leads = employees.select(
        F.col("user_id").alias("lead_id"), F.col("email").alias("lead_email")
    )
    self_and_manager = F.posexplode(
        F.array("user_id", F.nullif(F.col("manager_id"), F.col("user_id")))
    )
    edges = employees.select("user_id", self_and_manager.alias("steps_up", "lead_id"))
    closure = new_pairs = materialize(
        selective_salted_join(edges, leads, "lead_id", ["user_id"])
    )
    depth = 1
    while not (frontier := new_pairs.filter(F.col("steps_up") == depth)).isEmpty():
        ancestor_paths = closure.filter(F.col("steps_up") > 0).withColumnRenamed(
            "user_id", "via"
        )
        incomplete_paths = frontier.select("user_id", F.col("lead_id").alias("via"))
        extended_paths = selective_salted_join(
            incomplete_paths, ancestor_paths, "via", ["user_id"]
        )
        new_pairs = materialize(
            extended_paths.drop("via")
            .withColumn("steps_up", F.col("steps_up") + depth)
            .join(closure, ["user_id", "lead_id"], "left_anti")
        )
        closure = closure.unionByName(new_pairs)
        depth *= 2
    return closure


def chain_audit(sellers: DataFrame) -> DataFrame:
    """Find email addresses that differ between an employee's stored chain and the hierarchy.

    An address is ``missing`` if it is only reachable through ``manager_id``, and ``extra`` if it
    appears only in the stored chain.
    """
    employees = (
        get_latest_snapshot(sellers)
        .select("user_id", "email", "manager_id", "chain")
        .distinct()
    )
    expected = build_management_closure(employees).select(
        "user_id", F.col("lead_email").alias("address"), "steps_up"
    )
    stored = employees.select("user_id", F.explode(split_chain()).alias("address"))
    is_expected = F.col("steps_up").isNotNull()
    return (
        expected.filter(F.col("address") != "")
        .unionByName(stored, allowMissingColumns=True)
        .groupBy("user_id", "address")
        .agg(
            F.bool_or(~is_expected).alias("is_stored"),
            F.min("steps_up").alias("steps_up"),
        )
        .filter(F.col("is_stored") != is_expected)
        .withColumn("finding", F.when(is_expected, "missing").otherwise("extra"))
        .select("user_id", "address", "finding", "steps_up")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in an undirected edge list (``node``, ``other``) with its ``component``.

    Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component
    analysis", ICDE 2020). In each iteration, every node merges into the node with the smallest hash
    among itself and its neighbours. This is a plain aggregation, so it handles nodes of any degree.
    The graph shrinks by a constant factor per iteration until no edges remain.
    """
    with CheckpointScope() as checkpoints:
        mappings = []
        edges = checkpoints.write(_symmetrize_edges(edges))
        while not edges.isEmpty():
            closed_neighbourhoods = edges.select(
                "node", F.explode(F.array("node", "other")).alias("other")
            )
            representative = F.min_by(
                "other", F.xxhash64("other", F.lit(len(mappings)))
            )
            mapping = checkpoints.write(
                closed_neighbourhoods.groupBy("node").agg(
                    representative.alias("component")
                )
            )
            mappings.append(mapping)
            other_mapping = mapping.toDF("other", "other_component")
            canonical_edges = edges.filter(F.col("node") < F.col("other"))
            joined = selective_salted_join(canonical_edges, mapping, "node", ["other"])
            joined = selective_salted_join(
                joined, other_mapping, "other", ["node"], counted=canonical_edges
            )
            contracted_edges = checkpoints.write(
                _symmetrize_edges(joined.select("component", "other_component"))
            )
            checkpoints.release(edges)
            edges = contracted_edges

        labels = mappings.pop() if mappings else edges.toDF("node", "component")
        for mapping in reversed(mappings):
            final_labels = labels.toDF("component", "final")
            resolved = selective_salted_join(
                mapping, final_labels, "component", ["node"], "left"
            )
            labels = resolved.select(
                "node", F.coalesce("final", "component").alias("component")
            )
        return materialize(labels)


def _symmetrize_edges(pairs: DataFrame) -> DataFrame:
    """Return the distinct edges in both directions, excluding self-loops."""
    edges = pairs.toDF("node", "other").filter(F.col("node") != F.col("other"))
    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return edges.select(
        F.inline(F.array(F.struct("node", "other"), reversed_edge))
    ).distinct()


def account_families(name_parent_pairs: DataFrame) -> DataFrame:
    """Group parent accounts that are linked, directly or transitively, by shared account names.

    Each group's ``family`` label is its minimum parent account. Parents that share a name are
    linked to the minimum among them (the hub) rather than pairwise, so a common name adds only one
    edge per parent.
    """
    hubs = name_parent_pairs.groupBy("account_name").agg(
        F.min("parent_account").alias("hub")
    )
    pairs_with_hub = salted_join(
        name_parent_pairs, hubs, "account_name", ["parent_account"]
    )
    edges = materialize(pairs_with_hub.select("parent_account", "hub"))
    components = connected_components(edges).withColumnRenamed("node", "parent_account")
    # Count each name only at its hub to avoid double-counting in the family total.
    parents = materialize(
        edges.groupBy("parent_account")
        .agg(F.count_if(F.col("parent_account") == F.col("hub")).alias("names"))
        .join(components, "parent_account", "left")
        .withColumn("component", F.coalesce("component", "parent_account"))
    )
    families = parents.groupBy("component").agg(
        F.min("parent_account").alias("family"),
        F.count("*").alias("parent_count"),
        F.sum("names").alias("name_count"),
    )
    parents_with_family = salted_join(
        parents, families, "component", ["parent_account"]
    )
    return parents_with_family.select(
        "parent_account", "family", "parent_count", "name_count"
    )
