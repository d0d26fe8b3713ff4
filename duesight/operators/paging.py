"""Global row numbering and pagination without shuffling all rows to a single partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from duesight.errors import InvalidRequestError
from duesight.functions.values import quote_identifier
from duesight.operators.relational import aggregate, with_columns
from duesight.session import checkpoint

DEFAULT_PAGE_SIZE = 100
# Pages ending within this many rows use a per-partition top-N instead of a full sort.
MAX_LEADING_KEYS = 10_000

# monotonically_increasing_id stores the row position in these low bits and the partition id above them.
_POSITION_BITS = 33


def add_row_numbers(rows: DataFrame, *order_by: Column | str) -> tuple[DataFrame, int]:
    """Return ``rows`` with a 1-based ``row_no``, and the total row count. ``order_by`` must have no ties.

    Rows are numbered within range partitions, then offset by the total size of the preceding
    partitions. The checkpoint keeps the range boundaries stable, since Spark picks them by sampling.
    """
    partitioned = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = checkpoint(
        with_columns(partitioned, _place="monotonically_increasing_id()")
    )
    partition_id_expr = f"CAST(shiftright(_place, {_POSITION_BITS}) AS INT)"
    partition_sizes = dict(
        aggregate(
            indexed, [f"{partition_id_expr} AS range_no"], size="count(*)"
        ).collect()
    )

    offsets = [0]
    for partition_id in range(max(partition_sizes, default=0) + 1):
        offsets.append(offsets[-1] + partition_sizes.get(partition_id, 0))
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_expr}]"
    )
    numbered = with_columns(
        indexed, row_no=f"{offset_expr} + (_place & {2**_POSITION_BITS - 1}) + 1"
    )
    return numbered.drop("_place"), offsets[-1]


def add_page_numbers(
    rows: DataFrame, key: str, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Add ``row_no``, ``page_no``, ``page_row`` and ``page_count``, ordering by a unique key."""
    if page_size < 1:
        raise InvalidRequestError(f"the page size must be at least 1, not {page_size}")
    numbered, row_count = add_row_numbers(rows, key)
    return with_columns(
        numbered,
        page_no=f"(row_no - 1) div {page_size} + 1",
        page_row=f"CAST((row_no - 1) % {page_size} + 1 AS INT)",
        page_count=f"{-(-row_count // page_size)}L",
    )


def get_page(
    rows: DataFrame, key: str, page: int = 1, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return the given 1-based page, ordered by a unique key. Pages past the end are empty.

    Only the keys are ranked, nulls first. Large offsets use ``add_row_numbers`` so that no task holds all
    preceding keys. The page is then read with a key range filter, which allows data skipping on sorted files.
    """
    if page < 1 or page_size < 1:
        raise InvalidRequestError(
            f"there is no page {page} of {page_size} rows; both count from 1"
        )
    key_column = rows[quote_identifier(key)]
    page_keys = _get_keys_at_offset(
        rows.select(key_column.alias("key")), (page - 1) * page_size, page_size
    )
    bounds = aggregate(
        page_keys, [], low="min(key)", high="max(key)", has_null="bool_or(key IS NULL)"
    ).first()
    in_range = key_column.between(bounds.low, bounds.high)
    return rows.filter(
        in_range | key_column.isNull() if bounds.has_null else in_range
    ).orderBy(key_column)


def _get_keys_at_offset(keys: DataFrame, offset: int, limit: int) -> DataFrame:
    """Return up to ``limit`` values of ``key`` after skipping the lowest ``offset`` values."""
    if offset + limit <= MAX_LEADING_KEYS:
        return keys.orderBy("key").offset(offset).limit(limit)
    numbered, _ = add_row_numbers(keys, "key")
    return numbered.filter(f"row_no BETWEEN {offset + 1} AND {offset + limit}")
