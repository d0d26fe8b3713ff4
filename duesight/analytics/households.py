"""Group accounts by household so that they can be handled together."""

from __future__ import annotations

from pyspark.sql import DataFrame

from duesight.functions.terms import PLACEHOLDER_MOBILES
from duesight.functions.text import trimmed
from duesight.functions.values import one_of
from duesight.operators.components import connected_components
from duesight.operators.relational import (
    aggregate,
    all_not_null,
    with_columns,
    lookup_join,
    project,
)


def borrower_groups(uploads: DataFrame) -> DataFrame:
    """Group each bank's accounts into connected components, linked directly or transitively by a
    shared customer id or phone number. The group id is the lowest account number in the group.
    """
    cleaned_uploads = with_columns(
        uploads.filter(all_not_null("bankmstid", "disbursementid")),
        node="concat(bankmstid, ':', disbursementid)",
        customerid=trimmed("customerid"),
        mobileno=trimmed("mobileno"),
    )
    phone = f"if({one_of('lower(mobileno)', PLACEHOLDER_MOBILES)}, NULL, mobileno)"
    identifiers = (
        cleaned_uploads.selectExpr(
            "bankmstid", "node", f"stack(2, 1, customerid, 2, {phone}) AS (kind, value)"
        )
        .filter("value <> ''")
        .distinct()
    )
    # Link accounts that share an identifier to its lowest node only, to avoid all-pairs edges.
    identifier_key = ["bankmstid", "kind", "value"]
    shared_ids = aggregate(
        identifiers, identifier_key, first="min(node)", holders="count(*)"
    ).filter("holders > 1")
    edges = project(
        lookup_join(identifiers, shared_ids, identifier_key, "inner"),
        a="node",
        b="first",
    )

    accounts = with_columns(
        cleaned_uploads.select("node", "bankmstid", "disbursementid")
        .distinct()
        .join(connected_components(edges), "node", "left"),
        linked="component IS NOT NULL",
    )
    groups = aggregate(
        accounts.filter("linked"),
        ["component"],
        group_id="min(disbursementid)",
        group_size="count(*)",
    )
    return project(
        lookup_join(
            with_columns(accounts, component="coalesce(component, node)"),
            groups,
            ["component"],
        ),
        "bankmstid",
        "disbursementid",
        group_id="coalesce(group_id, disbursementid)",
        group_size="coalesce(group_size, 1)",
    )
