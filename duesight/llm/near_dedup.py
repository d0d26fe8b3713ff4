"""Cluster near-duplicate documents using MinHash LSH buckets and star-shaped candidate graphs.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no further cost.
2. Each bucket has one centre, and its other members (spokes) get an edge to the centre only. A bucket of
   n nodes thus yields n - 1 candidate edges, which are verified against the full shingle sets and merged
   into connected components.
3. A star misses the edge between two spokes that are both dissimilar to its centre. If its spokes still
   span several components, each spoke outside the largest component acts as a centre in turn. Tasks
   compare blocks of bounded size and emit only verified edges that merge two components.

As a result, no similar pair that shares a bucket is missed. Before step 3 runs any comparison, an exact
positional filter prunes texts with too many shingles that occur in no other component, so documents that
fill one template with different words need no comparisons. The worst case is still quadratic: documents
that each omit different parts of a common text and all fall just below the similarity threshold.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from duesight.llm.arrays import RaggedArray
from duesight.llm.frames import (
    DOCUMENT_KEY,
    NULL_ID_SENTINEL,
    ColumnPassthrough,
    count_by_key,
    require,
    salted_join,
)
from duesight.llm.minhash import MinHasher
from duesight.llm.runtime import map_groups, map_texts
from duesight.llm.set_index import SetIndex
from duesight.operators.components import connected_components
from duesight.operators.relational import (
    aggregate,
    with_columns,
    project,
    union_by_name,
)
from duesight.scratch import Scratch
from duesight.session import run_jobs_concurrently

# Approximate number of shingles per comparison block. Each node adds a fixed overhead of _NODE_LOAD.
BLOCK_SHINGLES = 1_000_000
_NODE_LOAD = 100

_KEY_COLUMNS = list(DOCUMENT_KEY)
_KEY_STRUCT = f"struct({', '.join(_KEY_COLUMNS)})"


def group_near_duplicates(
    documents: DataFrame, min_percent: int = 75, hasher: MinHasher = MinHasher()
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Adds ``n_shingles``, ``component_id`` (the smallest id in the document's connected component) and
    ``kept``, which is true for the first document of each component.

    A text with no words matches nothing. Null ids sort last, so ``component_id`` is null only if every
    member's id is null. Different texts with the same id are distinct documents, ordered by their
    ``xxhash64``. Rows with the same id and text count as one document and get the same result.
    """
    passthrough = ColumnPassthrough(documents, "doc_id", "text")
    keyed = with_columns(passthrough.rows, **DOCUMENT_KEY)
    grouped = keyed.join(
        _NearDuplicateSearch(keyed, min_percent, hasher).verdicts(), _KEY_COLUMNS
    )
    return passthrough.finish(
        grouped, n_shingles="n_shingles", component_id="component_id", kept="kept"
    )


def drop_near_duplicates(
    documents: DataFrame, min_percent: int = 75, hasher: MinHasher = MinHasher()
) -> DataFrame:
    """Return one row per document that ``group_near_duplicates`` keeps, with its columns unchanged."""
    passthrough = ColumnPassthrough(documents, "doc_id", "text")
    keyed = with_columns(passthrough.rows, **DOCUMENT_KEY)
    representatives = (
        _NearDuplicateSearch(keyed, min_percent, hasher).verdicts().filter("kept")
    )
    return passthrough.finish(
        keyed.dropDuplicates(_KEY_COLUMNS).join(
            representatives, _KEY_COLUMNS, "left_semi"
        )
    )


@dataclass
class _NearDuplicateSearch:
    documents: DataFrame
    min_percent: int
    hasher: MinHasher

    def __post_init__(self):
        require(0 < self.min_percent <= 100, "min_percent must be from 1 to 100")
        self.scratch = Scratch(self.documents.sparkSession)

    def verdicts(self) -> DataFrame:
        """Return ``n_shingles``, ``component_id`` and ``kept``, with one row per document key."""
        sketches = map_texts(
            self.documents.select(*_KEY_COLUMNS, "text"),
            partial(_sketch_batch, hasher=self.hasher),
            "id_order long, text_hash long, n_shingles long, digest binary, buckets array<long>",
        )
        sketches = self.scratch.save(sketches, "sketches")
        nodes = self._nodes(sketches)
        representatives = self._first_documents(nodes, self._components(nodes))
        assignments = salted_join(
            sketches.select(*_KEY_COLUMNS, "n_shingles", "digest").distinct(),
            representatives,
            "digest",
            weights=nodes,
            salt=", ".join(_KEY_COLUMNS),
        )
        results = project(
            with_columns(
                assignments, first=f"if(n_shingles > 0, first, {_KEY_STRUCT})"
            ),
            *_KEY_COLUMNS,
            "n_shingles",
            component_id=f"nullif(first.id_order, {NULL_ID_SENTINEL})",
            kept=f"first = {_KEY_STRUCT}",
        )
        return self.scratch.conclude(results, "near-duplicates")

    def _nodes(self, sketches: DataFrame) -> DataFrame:
        """Build one ``node`` per distinct shingle set, with its ``first`` document and row count (``weight``)."""
        distinct_sets = aggregate(
            sketches,
            ["digest", "n_shingles"],
            first=f"min({_KEY_STRUCT})",
            weight="count(*)",
            buckets="any_value(buckets)",
        )
        return self.scratch.save(
            with_columns(distinct_sets, node="monotonically_increasing_id()"), "nodes"
        )

    def _components(self, nodes: DataFrame) -> DataFrame:
        """Return the connected ``component`` of each ``node`` that has a verified edge."""
        members = self._shared_buckets(nodes)
        spokes, shingle_sets = run_jobs_concurrently(
            nodes.sparkSession,
            lambda: self.scratch.save(_build_star_edges(members), "spokes"),
            lambda: self._full_sets(nodes.join(members, "node", "left_semi")),
        )
        components = connected_components(
            self._confirm(spokes, shingle_sets), self.scratch
        )
        missed_edges = self._links_between_spokes(
            _with_components(spokes, components), shingle_sets
        )
        if missed_edges.isEmpty():
            return components
        known_edges = project(components, a="node", b="component")
        return connected_components(
            union_by_name([known_edges, missed_edges]), self.scratch
        )

    def _shared_buckets(self, nodes: DataFrame) -> DataFrame:
        """Return the members of buckets with more than one node, with the bucket size as ``weight``."""
        members = project(
            nodes, "node", "n_shingles", tie="hash(digest)", bucket="explode(buckets)"
        )
        sizes = self.scratch.save(
            count_by_key(members, "bucket").filter("weight > 1"), "buckets"
        )
        shared_members = salted_join(
            members, sizes, "bucket", weights=sizes, salt="node"
        )
        return self.scratch.save(shared_members, "members")

    def _full_sets(self, nodes: DataFrame) -> DataFrame:
        texts = self.documents.select(*_KEY_COLUMNS, "text").join(
            nodes.select("first.*", "node"), _KEY_COLUMNS
        )
        shingle_sets = map_texts(
            texts.dropDuplicates(_KEY_COLUMNS).select("node", "text"),
            partial(_shingle_batch, hasher=self.hasher),
            "node long, shingles array<long>",
        )
        return self.scratch.save(shingle_sets, "shingles")

    def _similar(self, overlap: str, sizes: str) -> str:
        """Build the Jaccard threshold predicate from two sets' intersection size and the sum of their sizes."""
        return (
            f"{100 + self.min_percent}L * {overlap} >= {self.min_percent} * ({sizes})"
        )

    def _confirm(self, spokes: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Verify ``spokes`` against their centres and return the similar pairs as edges (``a``, ``b``)."""
        sized_spokes = with_columns(spokes, sizes="n_shingles + centre_shingles")
        candidates = sized_spokes.filter(
            self._similar("least(n_shingles, centre_shingles)", "sizes")
        )
        pairs = salted_join(
            candidates.join(shingle_sets, "node"),
            shingle_sets.toDF("centre", "centre_set"),
            "centre",
            weights=count_by_key(spokes, "centre"),
            salt="node",
        )
        edges = pairs.filter(
            self._similar("size(array_intersect(shingles, centre_set))", "sizes")
        )
        return project(edges, a="node", b="centre")

    def _links_between_spokes(
        self, spokes: DataFrame, shingle_sets: DataFrame
    ) -> DataFrame:
        """Return edges (``a``, ``b``) between components that have similar ``spokes`` in the same star."""
        spokes = self._in_mixed_stars(spokes)
        if not (multi_block_spokes := spokes.filter("member_blocks > 1")).isEmpty():
            filtered_spokes = self._in_mixed_stars(
                self._able_to_link(multi_block_spokes, shingle_sets)
            )
            spokes = union_by_name(
                [spokes.filter("member_blocks = 1"), filtered_spokes]
            )
        # Block nested-loop join within each star: every cell pairs one probe block (spokes outside the
        # largest component) with one member block (drawn from all spokes).
        member_cells = """transform(sequence(0L, stray_blocks - 1), block ->
            struct(xxhash64(centre, block, pmod(xxhash64(node), member_blocks)) AS cell, false AS leads))"""
        probe_cells = """transform(sequence(0L, member_blocks - 1), block ->
            struct(xxhash64(centre, pmod(xxhash64(node), stray_blocks), block) AS cell, true AS leads))"""
        cells = spokes.join(shingle_sets, "node").selectExpr(
            "component",
            "shingles",
            f"inline(concat({member_cells}, if(component = largest, array(), {probe_cells})))",
        )
        edges = map_groups(
            cells,
            "cell",
            partial(_link_cell, min_percent=self.min_percent),
            "a long, b long",
        )
        return self.scratch.save(edges, "links")

    def _in_mixed_stars(self, spokes: DataFrame) -> DataFrame:
        """Return the ``spokes`` of multi-component stars, with each star's ``largest`` component and block counts."""
        spokes = spokes.select("centre", "node", "n_shingles", "component")
        component_stats = aggregate(
            spokes,
            ["centre", "component"],
            weight="count(*)",
            load=f"sum(n_shingles + {_NODE_LOAD})",
        )
        star_stats = aggregate(
            component_stats,
            ["centre"],
            weight="sum(weight)",
            largest="max_by(component, load)",
            member_blocks=f"ceil(sum(load) / {BLOCK_SHINGLES})",
            stray_blocks=f"ceil((sum(load) - max(load)) / {BLOCK_SHINGLES})",
        )
        mixed_stars = self.scratch.save(
            star_stats.filter("stray_blocks > 0"), "mixed-stars"
        )
        joined = salted_join(
            spokes, mixed_stars, "centre", weights=mixed_stars, salt="node"
        )
        return self.scratch.save(joined, "unsettled")

    def _able_to_link(self, spokes: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Keep the ``spokes`` that share enough shingles with other components to reach the threshold.

        The intersection of two spokes is bounded by either one's cross-component shingle count
        (``crossing``), and their union also includes the other's component-exclusive shingles. This
        exact bound prunes texts that only share a licence or a template.
        """
        nodes = spokes.select("node", "component").distinct()
        shingles = project(
            shingle_sets.join(nodes, "node"),
            "node",
            "component",
            shingle="explode(shingles)",
        )
        shared_shingles = aggregate(
            shingles,
            ["shingle"],
            weight="count(*)",
            crosses="min(component) < max(component)",
        ).filter("crosses")
        occurrences = salted_join(
            shingles,
            shared_shingles,
            "shingle",
            weights=shared_shingles,
            salt="node",
            how="left_semi",
        )
        shared_counts = self.scratch.save(
            aggregate(occurrences, ["node"], crossing="count(*)"), "crossing"
        )
        spoke_stats = spokes.drop("weight").join(shared_counts, "node")
        star_stats = aggregate(
            spoke_stats,
            ["centre"],
            weight="count(*)",
            fewest_own="min(n_shingles - crossing)",
        )
        candidates = salted_join(
            spoke_stats, star_stats, "centre", weights=star_stats, salt="node"
        )
        return candidates.filter(
            self._similar("crossing", "n_shingles + crossing + fewest_own")
        )

    def _first_documents(self, nodes: DataFrame, components: DataFrame) -> DataFrame:
        """Map each ``digest`` to the representative (``first``) document of its component."""
        labeled_nodes = _with_components(
            nodes.select("node", "digest", "first"), components
        )
        representatives = aggregate(
            labeled_nodes, ["component"], first="min(first)", weight="count(*)"
        )
        joined = salted_join(
            labeled_nodes.drop("first"),
            representatives,
            "component",
            weights=representatives,
            salt="node",
        )
        return joined.select("digest", "first")


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    return with_columns(
        rows.join(components, "node", "left"), component="coalesce(component, node)"
    )


def _build_star_edges(members: DataFrame) -> DataFrame:
    """Return the distinct edges from each ``node`` to the ``centre`` of each of its buckets.

    The centre is the member with the largest total bucket size, which among edited copies is the one
    closest to the original. Buckets therefore tend to pick the same centre and produce the same edges.
    """
    scored_members = with_columns(members, reach="sum(weight) OVER (PARTITION BY node)")
    centres = aggregate(
        scored_members, ["bucket"], hub="max(struct(reach, tie, node, n_shingles))"
    )
    sizes = members.select("bucket", "weight").distinct()
    stars = salted_join(members, centres, "bucket", weights=sizes, salt="node")
    spokes = project(
        stars, "node", "n_shingles", centre="hub.node", centre_shingles="hub.n_shingles"
    )
    return spokes.filter("node <> centre").distinct()


def _link_cell(cell: pa.Table, min_percent: int) -> pa.Table:
    """Compare each probe set (``leads``) with the cell's member sets and return the edges that merge components."""
    cell = cell.filter(_linkable_mask(cell, min_percent))
    is_probe = cell["leads"].to_numpy()
    shingle_sets = cell["shingles"].combine_chunks()
    if is_probe.all() or not is_probe.any():
        return _links_to_table([])
    probes, members = (
        RaggedArray.of_lists(shingle_sets.filter(mask))
        for mask in (is_probe, ~is_probe)
    )
    labels = np.concatenate(
        [cell["component"].to_numpy()[mask] for mask in (~is_probe, is_probe)]
    )
    index, edges = SetIndex(members), []
    for position, probe in enumerate(probes, start=len(members)):
        overlap = index.intersection_sizes(probe)
        is_similar = (100 + min_percent) * overlap >= min_percent * (
            len(probe) + members.lengths
        )
        for other_label in np.setdiff1d(
            labels[: len(members)][is_similar], labels[position]
        ):
            edges.append((labels[position], other_label))
            labels[labels == other_label] = labels[position]
    return _links_to_table(edges)


def _linkable_mask(cell: pa.Table, min_percent: int) -> np.ndarray:
    """Return a mask of the sets in ``cell`` that pass the bound from ``_NearDuplicateSearch._able_to_link``."""
    shingle_sets = RaggedArray.of_lists(cell["shingles"].combine_chunks())
    unique_shingles, shingle_ids = np.unique(shingle_sets.values, return_inverse=True)
    labels = cell["component"].to_numpy()[shingle_sets.rows]
    label_by_shingle = np.empty_like(unique_shingles)
    label_by_shingle[shingle_ids] = labels
    is_shared = np.bincount(shingle_ids, labels != label_by_shingle[shingle_ids]) > 0
    shared_counts = shingle_sets.count(is_shared[shingle_ids])
    return 100 * shared_counts >= min_percent * (
        shingle_sets.lengths + (shingle_sets.lengths - shared_counts).min()
    )


def _links_to_table(edges: list[tuple[int, int]]) -> pa.Table:
    return pa.table(dict(zip("ab", np.array(edges, dtype=np.int64).reshape(-1, 2).T)))


def _sketch_batch(batch: pa.RecordBatch, hasher: MinHasher) -> pa.RecordBatch:
    shingle_sets = hasher.shingle_sets(batch["text"])
    return pa.record_batch(
        {name: batch[name] for name in _KEY_COLUMNS}
        | {
            "n_shingles": shingle_sets.lengths,
            "digest": pa.array(
                [blake2b(row, digest_size=16).digest() for row in shingle_sets]
            ),
            "buckets": hasher.buckets(shingle_sets).to_lists(),
        }
    )


def _shingle_batch(batch: pa.RecordBatch, hasher: MinHasher) -> pa.RecordBatch:
    shingle_sets = hasher.shingle_sets(batch["text"])
    shingles = RaggedArray(
        shingle_sets.values.view(np.int64), shingle_sets.bounds
    ).to_lists()
    return pa.record_batch({"node": batch["node"], "shingles": shingles})
