"""Exact Jaccard similarity self-join on word shingles, using R-trees of count vectors.

Two similar sets share a shingle class in their prefixes (their rarest shingles), so each prefix class is used as a
blocking key. Within a *block*, a set is represented by a count vector: its shingles from that class onwards, bucketed
by signature. An R-tree prunes pairs by an upper bound on their overlap, and the remaining candidates are verified.
Large blocks are split into tiles, and a *cell* pairs one tile of hosts (the build side) with one tile of probes, so no
task holds a whole block.

Text is split on ASCII whitespace, with A to Z lowercased. A text with fewer words than the shingle length produces a
single shingle. A text that is null or has no words produces no shingles and matches nothing.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    isnull,
    least,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from wakeline.functions.columns import once
from wakeline.llm.arrays import (
    to_binary_column,
    to_ragged_bytes,
    lengths_to_offsets,
    lengths_to_row_indices,
    runs,
)
from wakeline.llm.documents import DOCUMENT_KEY, filter_kept_rows
from wakeline.llm.rtree import CountTree, Points
from wakeline.llm.shingles import ShingledCorpus, build_shingles
from wakeline.operators.graph import connected_components
from wakeline.operators.joins import balanced_join, prepare_join, salted_join
from wakeline.session import materialize_with_metrics, new_workspace_path
from wakeline.sources.tables import write_table

SHINGLE_WORDS, PERCENT = 5, 80
GROUPS, TILE = 32, 256

_CLASSES_PER_STEP = 1 << 16
# An exhaustive search is cheap when a block has at most this many members outside its largest component.
_FEW_OUTSIDERS = 32
_ENTRIES = "block long, node long, size long, rest long, point binary"
_ENTRY_COLUMNS = ("block", "node", "size", "rest", "point", "component")
_ENDS = ("source", "target")
_CANDIDATES = "source struct<node: long, component: long>, target struct<node: long, component: long>, bound double"


def _materialize(df: DataFrame, name: str) -> DataFrame:
    return write_table(df, new_workspace_path(df.sparkSession, name))


def _build_block_entries(sets: pa.RecordBatch, percent: int) -> pa.RecordBatch:
    """Build a set's count vector for each class whose suffix (``rest``, from that class on) can meet the threshold."""
    classes = sets["classes"].flatten()
    lengths = sets["classes"].value_lengths().to_numpy()
    signature = classes.field("signature").to_numpy()
    weight = classes.field("weight").to_numpy()
    row = lengths_to_row_indices(lengths)
    cum_weight = lengths_to_offsets(weight)
    end = lengths_to_offsets(lengths)[row + 1]
    size = sets["size"].to_numpy()[row]
    suffix_size = cum_weight[end] - cum_weight[:-1]
    prefix = np.flatnonzero(100 * suffix_size >= percent * size)
    totals = np.zeros((len(weight) + 1, GROUPS), np.int32)
    totals[np.arange(1, len(totals)), signature % GROUPS] = weight
    np.cumsum(totals, axis=0, out=totals)
    points = to_binary_column(
        (totals[end[prefix]] - totals[prefix]).ravel(),
        GROUPS * np.arange(len(prefix) + 1),
    )
    columns = [
        signature[prefix],
        sets["node"].take(row[prefix]),
        size[prefix],
        suffix_size[prefix],
        points,
    ]
    return pa.record_batch(columns, ["block", "node", "size", "rest", "point"])


def _index(corpus: ShingledCorpus, percent: int) -> tuple[DataFrame, DataFrame]:
    """Return the sets with enough shared shingles to match, and their block entries with one ``component`` per set."""

    def build_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = lengths_to_offsets(batch["classes"].value_lengths().to_numpy())[
                :-1
            ]
            for start, length in zip(*runs(offsets // _CLASSES_PER_STEP)):
                yield _build_block_entries(batch.slice(start, length), percent)

    sets = _materialize(
        corpus.sets.filter(
            100 * _array_sum(col("classes.weight")) >= percent * col("size")
        ),
        "sets",
    )
    entries = _materialize(sets.mapInArrow(build_entries, _ENTRIES), "entries")
    blocks = entries.groupBy("block").agg(
        F.min("size").alias("smallest"), F.count("*").alias("members")
    )
    # Documents that share boilerplate inflate a block without being similar. Most cannot match even its smallest set.
    can_match = (100 + percent) * col("rest") >= percent * (
        col("size") + col("smallest")
    )
    eligible = balanced_join(
        entries, blocks.filter(col("members") > 1), ["block"]
    ).filter(can_match)
    return sets, eligible.select(*entries.columns, col("node").alias("component"))


def _array_sum(values: Column) -> Column:
    return aggregate(
        values, lit(0).cast("long"), lambda acc, x: acc + coalesce(x, lit(0))
    )


def _find_unresolved_blocks(entries: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the entries of multi-component blocks, the remaining pair count, and the maximum ``outsiders`` count.

    ``outsiders`` counts a block's members outside its largest component. Each entry is joined with its block's counts
    and ``hub``: the member with the fewest rarer shingles, which is the most likely to match any other member.
    """
    hub = F.min(struct((col("size") - col("rest")).alias("rarer"), "node"))
    component_stats = entries.groupBy("block", "component").agg(
        F.count("*").alias("count"), hub.alias("hub")
    )
    largest = F.max(struct("count", "component"))
    blocks = component_stats.groupBy("block").agg(
        F.sum("count").alias("members"),
        (F.sum("count") - largest["count"]).alias("outsiders"),
        largest["component"].alias("main"),
        F.min("hub")["node"].alias("hub"),
    )
    num_pairs = F.sum(col("members").cast("double") * col("outsiders"))
    blocks, metrics = materialize_with_metrics(
        blocks.filter(col("outsiders") > 0), pairs=num_pairs, most=F.max("outsiders")
    )
    return (
        balanced_join(entries, blocks, ["block"]),
        metrics["pairs"] or 0,
        metrics["most"] or 0,
    )


def _cells(entries: DataFrame, seed: int, every_tile: bool) -> DataFrame:
    """Assign entries to cells. All members are hosts, but only those outside the largest component are probes.

    Each probe is replicated to every searched tile. A block with few probes can therefore use small tiles, which
    increase parallelism while still producing at most about one copy per member.
    """
    adaptive_size = least(greatest("outsiders", lit(TILE // 8)), lit(TILE))
    tile_size = adaptive_size if every_tile else TILE // 4
    host_tiles = ceil(col("members") / tile_size)
    probe_tiles = ceil(col("outsiders") / tile_size)
    salt = when(col("node") == col("hub"), 0).otherwise(
        xxhash64("node", "block", lit(seed))
    )
    host = pmod(salt, host_tiles)
    probe = pmod(salt, probe_tiles)
    can_probe = col("component") != col("main")
    grid_rows = host_tiles if every_tile else lit(1)
    empty = array().cast("array<long>")
    # Cells are numbered in row-major order, with one row per host tile.
    row_cells = when(
        host < grid_rows, sequence(host * probe_tiles, (host + 1) * probe_tiles - 1)
    ).otherwise(empty)
    column_cells = when(
        can_probe, sequence(probe, grid_rows * probe_tiles - 1, probe_tiles)
    ).otherwise(empty)
    exploded = entries.withColumn("cell", explode(array_union(row_cells, column_cells)))
    is_host = col("cell").between(host * probe_tiles, (host + 1) * probe_tiles - 1)
    is_probe = can_probe & (col("cell") % probe_tiles == probe)
    return exploded.select(
        *_ENTRY_COLUMNS, "cell", is_host.alias("is_host"), is_probe.alias("is_probe")
    )


def _rebatch_by_cell(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Regroup rows sorted by cell into batches of complete cells, and yield each batch with its rows' cell indices."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        starts, lengths = runs(rows["block"].to_numpy(), rows["cell"].to_numpy())
        if len(starts):
            yield rows.slice(0, starts[-1]), lengths_to_row_indices(lengths[:-1])
            pending = [rows.slice(starts[-1])]
    for rows in pending:
        yield rows, np.zeros(len(rows), np.int64)


def _search_cells(
    rows: pa.RecordBatch, cell: np.ndarray, percent: int
) -> Iterator[tuple[np.ndarray, ...]]:
    counts = to_ragged_bytes(rows["point"])[0].view(np.int32).reshape(-1, GROUPS)
    points = Points(counts, rows["size"].to_numpy(), cell, rows["component"].to_numpy())
    node = rows["node"].to_numpy()
    hosts, probes = (
        np.flatnonzero(rows[role].to_numpy(zero_copy_only=False))
        for role in ("is_host", "is_probe")
    )
    for probe, host, bound in CountTree(points.take(hosts)).search(
        points.take(probes), percent
    ):
        yield node[probes[probe]], node[hosts[host]], bound


def _select_best_candidates(
    source: np.ndarray, target: np.ndarray, bound: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Keep each source's lowest target and its lowest target with the highest bound. Rows must be grouped by source."""
    starts, lengths = runs(source)
    is_best = bound == np.repeat(np.maximum.reduceat(bound, starts), lengths)
    best = np.repeat(
        np.minimum.reduceat(np.where(is_best, target, target.max()), starts), lengths
    )
    mask = (target == best) | (
        target == np.repeat(np.minimum.reduceat(target, starts), lengths)
    )
    return source[mask], target[mask], bound[mask]


def _lookup_components(nodes: np.ndarray, rows: pa.RecordBatch) -> pa.StructArray:
    return (
        rows.select(["node", "component"])
        .take(pc.index_in(nodes, rows["node"]))
        .to_struct_array()
    )


def _candidates(cells: DataFrame, percent: int, every_pair: bool) -> DataFrame:
    """Return the candidate pairs that pass R-tree pruning: all of them if ``every_pair``, else at most two per set."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, cell in _rebatch_by_cell(batches):
            candidates = _search_cells(rows, cell, percent)
            if not every_pair and (
                candidates := [_select_best_candidates(*batch) for batch in candidates]
            ):
                source, target, bound = map(np.concatenate, zip(*candidates))
                order = np.lexsort((-bound, target, source))
                order = order[runs(source[order], target[order])[0]]
                candidates = [
                    _select_best_candidates(source[order], target[order], bound[order])
                ]
            for *sides, bound in candidates:
                yield pa.record_batch(
                    [*(_lookup_components(side, rows) for side in sides), bound],
                    [*_ENDS, "bound"],
                )

    pairs = (
        cells.repartition("block", "cell")
        .sortWithinPartitions("block", "cell")
        .mapInArrow(search_partition, _CANDIDATES)
    )
    if not every_pair:
        best_targets = array(
            F.min("target"), min_by("target", struct(-col("bound"), "target"))
        )
        pairs = (
            pairs.groupBy("source")
            .agg(best_targets.alias("target"))
            .withColumn("target", explode("target"))
        )
    return pairs.select(
        least("source", "target").alias("source"),
        greatest("source", "target").alias("target"),
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the pairs that meet the similarity threshold, with their ``intersection`` and ``union`` sizes.

    A single join fetches both sides of each pair, so the sets are shuffled only once.
    """
    endpoints = _materialize(pairs.distinct(), "candidates").withColumn(
        "node", explode(array("source.node", "target.node"))
    )
    payload = struct(
        "size", *(col("classes")[name].alias(name) for name in ("signature", "weight"))
    )
    joined = salted_join(endpoints, sets.select("node", payload.alias("set")), ["node"])
    pairs = joined.groupBy(*_ENDS).agg(collect_list("set").alias("both"))
    pair_sets = col("both")
    left, right = (
        map_from_arrays(pair_sets[side]["signature"], pair_sets[side]["weight"])
        for side in (0, 1)
    )
    shared_weights = map_values(
        map_zip_with(left, right, lambda _, w1, w2: when(w1 == w2, w1))
    )
    overlaps = pairs.withColumn("intersection", once(_array_sum(shared_weights)))
    overlaps = overlaps.withColumn(
        "union", pair_sets[0]["size"] + pair_sets[1]["size"] - col("intersection")
    )
    similar = overlaps.filter(100 * col("intersection") >= percent * col("union"))
    return _materialize(similar.select(*_ENDS, "intersection", "union"), "links")


def _make_component_merger(edges: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that relabels each row's ``component`` with the lowest one connected to it by ``edges``."""
    merged = connected_components(
        edges.select(*(col(side)["component"].alias(side) for side in _ENDS))
    )
    mapping = merged.select(
        col("node").alias("component"), col("component").alias("lowest")
    )
    join = prepare_join(
        mapping.filter(col("component") != col("lowest")), ["component"]
    )
    return (
        lambda df: join(df, "left")
        .withColumn("component", coalesce("lowest", "component"))
        .drop("lowest")
    )


def _find_connected_components(
    sets: DataFrame, entries: DataFrame, percent: int
) -> DataFrame:
    """Return the ``component`` of each ``node``, omitting the lowest node of each component.

    While a block has many unmerged members, fast passes link each set to its best candidates in the hub's tile, which
    merges a large near-duplicate cluster in linear time. The final pass checks every pair not yet connected, so no edge
    that would change a component is missed. Each pass merges only the previous pass's components, so each edge is
    processed once.
    """
    labels = sets.select("node", col("node").alias("component"))
    prev_num_pairs = float("inf")
    for iteration in count():
        entries, num_pairs, max_outsiders = _find_unresolved_blocks(entries)
        if not num_pairs:
            break
        is_last = max_outsiders <= _FEW_OUTSIDERS or num_pairs > prev_num_pairs / 2
        edges = _verify_pairs(
            _candidates(_cells(entries, iteration, is_last), percent, is_last),
            sets,
            percent,
        )
        merge = None if edges.isEmpty() else _make_component_merger(edges)
        if merge:
            labels = _materialize(merge(labels), "labels")
        if is_last:
            break
        entries = entries.select(*_ENTRY_COLUMNS)
        entries = _materialize(merge(entries) if merge else entries, "entries")
        prev_num_pairs = num_pairs
    return labels.filter(col("node") != col("component"))


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """Return all pairs of distinct shingle sets whose ``intersection`` is at least ``percent`` of their ``union``.

    Each set is identified by its smallest document id, with ``doc_id`` less than ``other_id``. A near-duplicate cluster
    has quadratically many pairs; :func:`assign_components` finds the clusters without enumerating the pairs.
    """
    corpus = build_shingles(docs, shingle_words, percent)
    sets, entries = _index(corpus, percent)
    cells = _cells(_find_unresolved_blocks(entries)[0], 0, every_tile=True)
    edges = _verify_pairs(_candidates(cells, percent, every_pair=True), sets, percent)
    for side in _ENDS:
        id_lookup = corpus.documents.groupBy(col("node").alias(side)).agg(
            F.min("doc_id").alias(f"{side}_id")
        )
        edges = balanced_join(
            edges.withColumn(side, col(side)["node"]), id_lookup, [side]
        )
    ids = array_sort(array("source_id", "target_id"))
    return edges.select(
        ids[0].alias("doc_id"), ids[1].alias("other_id"), "intersection", "union"
    )


def assign_components(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """Return ``doc_id``, the text's ``digest``, ``n_shingles``, ``component_id`` and ``is_first`` for each input row.

    ``component_id`` is the smallest id reachable via edges of at least ``percent`` similarity, and ``is_first`` marks
    that document. Null ids sort last, duplicate rows get identical results, and other columns are ignored.
    """
    corpus = build_shingles(docs, shingle_words, percent)
    labelled = balanced_join(
        corpus.documents,
        _find_connected_components(*_index(corpus, percent), percent),
        ["node"],
        "left",
    )
    labelled = labelled.withColumn("component", coalesce("component", "node"))
    key = struct(isnull("doc_id").alias("is_anonymous"), *DOCUMENT_KEY)
    clusters = labelled.filter(col("size") > 0).groupBy("component")
    clusters = clusters.agg(
        F.min(key).alias("first"), F.count("*").alias("members")
    ).filter(col("members") > 1)
    joined = balanced_join(labelled, clusters, ["component"], "left")
    first = coalesce("first", key)
    columns = (
        col("size").alias("n_shingles"),
        first["doc_id"].alias("component_id"),
        (first == key).alias("is_first"),
    )
    return joined.select(*DOCUMENT_KEY, *columns)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """Deduplicate by keeping one row for the first document of each component, with its columns unchanged."""
    grouped = assign_components(docs, shingle_words, percent).groupBy(
        *DOCUMENT_KEY, col("is_first").alias("kept")
    )
    return filter_kept_rows(docs, grouped.agg(F.count("*").alias("copies")))
