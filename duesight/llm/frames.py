"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesight.errors import InvalidRequestError
from duesight.functions.values import quote_identifier
from duesight.operators.relational import aggregate, with_columns, project

# Documents are ordered by id, nulls last.
NULL_ID_SENTINEL = 2**63 - 1
ID_ORDER = f"coalesce(cast(doc_id AS bigint), {NULL_ID_SENTINEL})"

# Composite key: rows that match on both values are treated as the same document.
DOCUMENT_KEY = {"id_order": ID_ORDER, "text_hash": "xxhash64(coalesce(text, ''))"}

SLICE_ROWS = 256
MAX_SALTED_KEYS = 20_000
MAX_BROADCAST_BYTES = 8 << 20


def require(condition: bool, message: str) -> None:
    """Raise ``InvalidRequestError`` if a parameter check fails."""
    if not condition:
        raise InvalidRequestError(message)


class ColumnPassthrough:
    """Passes a table's columns through an operator without name collisions.

    In ``rows``, the ``used`` columns keep their names and all others get temporary aliases.
    """

    def __init__(self, table: DataFrame, *used: str):
        self._names = {
            name.lower() if name.lower() in used else f"carried_{index}": name
            for index, name in enumerate(table.columns)
        }
        self.rows = table.toDF(*self._names)

    def name_of(self, column: str) -> str:
        """Return the alias of the input ``column`` in ``rows``."""
        matches = [
            alias
            for alias, name in self._names.items()
            if name.lower() == column.lower()
        ]
        require(len(matches) == 1, f"the table must have exactly one column {column}")
        return matches[0]

    def finish(self, rows: DataFrame, /, **results: str) -> DataFrame:
        """Restore the input columns from ``rows`` and append ``results``, replacing same-named columns."""
        passthrough_exprs = [
            f"{alias} AS {quote_identifier(name)}"
            for alias, name in self._names.items()
            if name.lower() not in map(str.lower, results)
        ]
        return project(rows, *passthrough_exprs, **results)


def count_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Return the row count per ``key`` as ``weight``."""
    return aggregate(rows, [key], weight="count(*)")


def compute_salt_counts(weights: DataFrame, key: str) -> DataFrame:
    """Return the number of salt buckets (``slices``) for each hot key, with a broadcast hint.

    Only the ``MAX_SALTED_KEYS`` most frequent keys can be salted, so an omitted key has at most
    ``SLICE_ROWS`` rows or ``1 / MAX_SALTED_KEYS`` of all rows.
    """
    num_partitions = int(weights.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = weights.filter(f"weight > {SLICE_ROWS}").select(key, "weight")
    top_keys = hot_keys.orderBy(F.desc("weight"), key).limit(MAX_SALTED_KEYS)
    salt_count_expr = (
        f"cast(least(ceil(weight / {SLICE_ROWS}), {4 * num_partitions}) AS int)"
    )
    return F.broadcast(project(top_keys, key, slices=salt_count_expr))


def salted_join(
    facts: DataFrame,
    table: DataFrame,
    key: str,
    *,
    weights: DataFrame,
    salt: str,
    how: str = "inner",
    hint: str | None = None,
) -> DataFrame:
    """Join ``facts`` to ``table`` on ``key``, salting hot keys to mitigate skew.

    ``weights`` holds the fact count per key as ``weight``. The facts of a hot key are hashed into salt
    buckets by the expressions in ``salt``, and the key's ``table`` rows are replicated to every bucket.
    The salt must not depend on row order, so that task retries assign the same buckets.
    """
    salt_counts = compute_salt_counts(weights, key)

    def with_salt(rows: DataFrame, salt_expr: str) -> DataFrame:
        return with_columns(
            rows.join(salt_counts, key, "left"), slice_no=salt_expr
        ).drop("slices")

    facts = with_salt(facts, f"pmod(hash({salt}), coalesce(slices, 1))")
    table = with_salt(table, "explode(sequence(0, coalesce(slices, 1) - 1))")
    return facts.join(table.hint(hint) if hint else table, [key, "slice_no"], how).drop(
        "slice_no"
    )


def join_counts(
    facts: DataFrame,
    counts: DataFrame,
    key: str,
    *,
    salt: str,
    how: str,
    row_bytes: str = "32",
) -> DataFrame:
    """Join ``facts`` to ``counts``, which has one row per ``key`` with its fact count as ``weight``.

    If the sum of ``row_bytes`` is within ``MAX_BROADCAST_BYTES``, broadcast ``counts`` to avoid
    shuffling the facts. Otherwise fall back to ``salted_join``.
    """
    if (
        aggregate(counts, [], size=f"sum({row_bytes})").first().size or 0
    ) <= MAX_BROADCAST_BYTES:
        return facts.join(F.broadcast(counts), key, how)
    return salted_join(facts, counts, key, weights=counts, salt=salt, how=how)


def prefilter_by_keys(facts: DataFrame, lookup_keys: DataFrame, key: str) -> DataFrame:
    """Keep the ``facts`` whose hashed ``key`` may be in ``lookup_keys``, without shuffling them.

    Only the low bits of the keys are broadcast, as a bitmap of at most ``MAX_BROADCAST_BYTES``, so
    false positives are possible but false negatives are not.
    """
    slot = f"shiftright({key}, 6) & {max(MAX_BROADCAST_BYTES // 16, 1) - 1}"
    bit = f"shiftleft(1L, CAST({key} & 63 AS INT))"
    bitmap = aggregate(lookup_keys, [f"{slot} AS slot"], bits=f"bit_or({bit})")
    candidates = (
        with_columns(facts, slot=slot)
        .join(F.broadcast(bitmap), "slot")
        .filter(f"bits & {bit} <> 0")
    )
    return candidates.drop("slot", "bits")
