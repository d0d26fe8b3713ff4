"""Extract the main text of web pages by diffing each page against its nearest neighbour.

Pages with similar paths on the same site share a template. Each page is paired with the page that has
the nearest path on its host, their text lines are aligned by longest common subsequence (LCS), and the
shared lines are removed.

A neighbour can also share real content: it may be a duplicate or another version of the article, or quote
a paragraph. Paragraphs are therefore only removed if other neighbours confirm the match, and prose inside
article markup is kept. Adverts and menus that vary between pages are not shared, so they are removed based
on their markup instead (see ``html_lines``).
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from duesight.llm.frames import ColumnPassthrough, join_counts, salted_join
from duesight.llm.html_lines import ContentConfidence, extract_text_lines
from duesight.llm.runtime import map_partitions, make_text_udf
from duesight.llm.urls import url_host, url_path
from duesight.operators.relational import (
    aggregate,
    with_columns,
    project,
    union_by_name,
)
from duesight.scratch import Scratch

_ADDRESS_EXPR = "concat(host, path)"
_FLAGS_TYPE = pa.list_(pa.bool_())
_LINES_TYPE = pa.list_(pa.struct({"text": pa.string(), "standing": pa.int8()}))

# Number of paths to compare against on each side of a page's own path, in sort order.
_NEIGHBOURS_PER_SIDE = 2


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace each page's ``html`` with its main ``text``: its blocks in order, separated by blank lines.

    A page's neighbours are the two preceding and two following paths on the same host. The nearest is
    the one with the longest common prefix; ties prefer the adjacent path, then the earlier one. See
    ``find_template_lines`` for which lines are removed. Pages with the same host and path are never
    compared with each other; one of them, chosen by the hash of its lines, represents the path.

    Pages with no host or no neighbours are cleaned using markup only. Null, empty or malformed HTML
    yields whatever text can be extracted, or ''. Every row is kept, regardless of its id.
    """
    spark = pages.sparkSession
    passthrough = ColumnPassthrough(pages, "url", "html")
    scratch = Scratch(spark)
    parse_udf = make_text_udf(
        spark, _parse_pages, "array<struct<text: string, standing: tinyint>>"
    )
    parsed_df = with_columns(
        passthrough.rows.withColumn("lines", parse_udf("html")),
        html="''",
        host=url_host("url"),
        path=url_path("url"),
    )
    parsed_df = scratch.save(
        with_columns(
            parsed_df, version=f"concat({_ADDRESS_EXPR}, '#', xxhash64(lines))"
        ),
        "page-lines",
    )

    shared_lines_df = map_partitions(
        _with_neighbours(
            scratch.save(_get_page_versions(parsed_df), "page-versions"), scratch
        ),
        _find_shared_lines,
        "version string, weight long, shared array<boolean>",
    )
    flagged_df = join_counts(
        parsed_df,
        scratch.conclude(shared_lines_df, "shared-lines", keep=parsed_df),
        "version",
        salt="spark_partition_id()",
        how="left",
        row_bytes="64 + octet_length(version) + size(shared)",
    )
    content_lines_expr = (
        "filter(lines.text, (line, place) -> shared IS NULL OR NOT shared[place])"
    )
    return passthrough.finish(
        flagged_df, text=f"array_join({content_lines_expr}, repeat(char(10), 2))"
    ).drop("html")


def _parse_pages(html: pa.Array) -> pa.Array:
    return pa.array(
        [extract_text_lines(page or "") for page in html.to_pylist()], _LINES_TYPE
    )


def _get_page_versions(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate pages by version, returning line hashes, confidence levels and the row count as ``weight``."""
    column_exprs = {
        "host": "host",
        "path": "path",
        "hashes": "transform(lines, line -> xxhash64(line.text))",
        "standings": "lines.standing",
    }
    pages = project(
        parsed_df.filter("host <> '' AND size(lines) > 0"), "version", **column_exprs
    )
    return aggregate(
        pages,
        ["version"],
        weight="count(*)",
        **{name: f"first({name})" for name in column_exprs},
    )


def _with_neighbours(versions_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Add the ``neighbours`` (path and line hashes) before and after each version's path.

    Paths are range-partitioned so that a large host is spread across many tasks. The few paths at a
    partition boundary get their missing neighbours from the boundaries of the host's other partitions.
    """
    paths_df = aggregate(
        versions_df,
        ["host", "path"],
        hashes="min_by(hashes, version)",
        versions="count(*)",
    )
    partitioned_df = with_columns(
        paths_df.repartitionByRange("host", "path"), range_no="spark_partition_id()"
    )
    partitioned_df = scratch.save(partitioned_df, "paths")

    def build_neighbours_expr(partition_by: str) -> str:
        window_exprs = (
            f"{window_fn}(struct(path, hashes), {offset}) OVER (PARTITION BY {partition_by} ORDER BY path)"
            for offset in range(1, _NEIGHBOURS_PER_SIDE + 1)
            for window_fn in ("lag", "lead")
        )
        return f"array({', '.join(window_exprs)})"

    windowed_df = with_columns(
        partitioned_df, neighbours=build_neighbours_expr("host, range_no")
    )
    is_boundary_expr = "exists(neighbours, neighbour -> neighbour IS NULL)"
    boundary_df = with_columns(
        windowed_df.filter(is_boundary_expr), beyond=build_neighbours_expr("host")
    )
    boundary_df = with_columns(
        boundary_df,
        neighbours="zip_with(neighbours, beyond, (near, far) -> coalesce(near, far))",
    )
    neighbours_df = union_by_name(
        [windowed_df.filter(f"NOT {is_boundary_expr}"), boundary_df]
    )
    return salted_join(
        with_columns(versions_df, address=_ADDRESS_EXPR),
        project(
            neighbours_df, address=_ADDRESS_EXPR, neighbours="array_compact(neighbours)"
        ),
        "address",
        weights=project(partitioned_df, address=_ADDRESS_EXPR, weight="versions"),
        salt="version",
    ).drop("address")


def _find_shared_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shared_masks = [_flag_shared_lines(**page) for page in batch.to_pylist()]
        flagged = batch.select(["version", "weight"]).append_column(
            "shared", pa.array(shared_masks, _FLAGS_TYPE)
        )
        yield flagged.filter(
            pa.array([mask.any() for mask in shared_masks], pa.bool_())
        )


def _flag_shared_lines(
    path: str, hashes: list, standings: list, neighbours: list[dict], **_
) -> np.ndarray:
    nearest_first = sorted(
        neighbours, key=lambda neighbour: -len(commonprefix([path, neighbour["path"]]))
    )
    neighbour_hashes = [np.array(neighbour["hashes"]) for neighbour in nearest_first]
    return find_template_lines(np.array(hashes), np.array(standings), neighbour_hashes)


def find_template_lines(
    lines: np.ndarray, standings: np.ndarray, neighbours: list[np.ndarray]
) -> np.ndarray:
    """Return a mask of a page's template ``lines``, given the lines of its ``neighbours``, nearest first.

    A neighbour is a *partial match* if it shares a line and both pages also have unshared lines; otherwise
    one page duplicates or extends the other. Plain lines are flagged if the nearest partial match has them.
    With several partial matches, any line found in a majority is flagged. With only one, shared paragraphs
    are flagged too, unless they are a majority of the page's paragraphs. With none, shared plain lines are
    flagged only if the page has more paragraphs than plain lines. ``CERTAIN`` lines are never flagged.
    """
    lcs_masks = [
        longest_common_subsequence(lines, neighbour_lines)
        for neighbour_lines in neighbours
    ]
    partial_matches = [
        mask
        for mask, neighbour_lines in zip(lcs_masks, neighbours)
        if 0 < mask.sum() < min(len(lines), len(neighbour_lines))
    ]
    is_plain = standings == ContentConfidence.PLAIN
    if not partial_matches:
        is_paragraph_heavy = (
            is_plain.sum() < (standings == ContentConfidence.PARAGRAPH).sum()
        )
        return is_plain & is_paragraph_heavy & np.any(lcs_masks, axis=0)
    in_nearest = partial_matches[0]
    if len(partial_matches) > 1:
        is_confirmed = 2 * np.sum(partial_matches, axis=0) > len(partial_matches)
    else:
        is_confirmed = in_nearest & (
            2 * (in_nearest & ~is_plain).sum() <= (~is_plain).sum()
        )
    return (in_nearest & is_plain | is_confirmed) & (
        standings != ContentConfidence.CERTAIN
    )


def longest_common_subsequence(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a mask over ``left`` marking a longest common subsequence with ``right``.

    Uses linear memory (Hirschberg, "A linear space algorithm for computing maximal common
    subsequences", 1975).
    """
    mask = np.isin(left, right)
    if not mask.any():
        return mask
    candidates = left[mask]
    right = right[np.isin(right, left)]
    if len(candidates) > 1 and not np.array_equal(candidates, right):
        head, tail = np.array_split(candidates, 2)
        lcs_lengths = (
            _lcs_prefix_lengths(head, right)
            + _lcs_prefix_lengths(tail[::-1], right[::-1])[::-1]
        )
        split = lcs_lengths.argmax()
        half_masks = longest_common_subsequence(
            head, right[:split]
        ), longest_common_subsequence(tail, right[split:])
        mask[np.flatnonzero(mask)] = np.concatenate(half_masks)
    return mask


def _lcs_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` with each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, dtype=np.int32)
    for line in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == line))
        )
    return lengths
