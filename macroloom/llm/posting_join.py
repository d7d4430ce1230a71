"""Set similarity join within posting lists, partitioned into tiles of bounded size.

Some members of a posting list are *probes*, which are compared with all members of other groups. A tile pairs one
block of a list's probes with one block of its members. Signatures are compared first. Full sets are fetched only for
pairs with enough collisions, once per tile rather than once per pair, and only links that merge two groups are
returned.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroloom.llm.arrays import flatten_binary, lengths_to_offsets, ranges, run_offsets
from macroloom.llm.minhash import VALUE_BITS, MinHash
from macroloom.llm.tasks import Columns, map_groups
from macroloom.operators.skew import join_summary

# Target number of shingles per block. Each set has a minimum weight, which also bounds the members per block.
BLOCK_SHINGLES = 1 << 20
MIN_SET_WEIGHT = 1024

PAIR_BATCH_SIZE = 1 << 17
COORDINATE_BATCH_SIZE = 16

# A sketch keeps 16 bits of each coordinate. Random collisions can cause false positives, but never false negatives.
SKETCH_TYPE = np.dtype("<u2")


def find_links(
    postings: DataFrame, sets: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    """Return links (a, b) between groups that connect each probe to every similar member of its posting list.

    `postings` has `token`, `node`, `size`, `group`, `is_probe` and `earlier`. Nodes in the same group are already
    connected. A pair whose `earlier` arrays share a (coordinate, value) token is handled by that token's list.
    `sets` has each node's `sketch` and its `text`, which is half the size of its hashed shingles.
    """
    tiles = _assign_tiles(postings, block_shingles).join(
        sets.select("node", "sketch"), "node"
    )
    schema = "tile long, node long, group long, partners array<long>"
    candidates = map_groups(tiles, "tile", partial(_count_collisions, minhash), schema)
    with_sets = candidates.join(sets.select("node", "text"), "node")
    return map_groups(
        with_sets, "tile", partial(_verify_candidates, minhash), "a long, b long"
    )


def _assign_tiles(postings: DataFrame, block_shingles: int) -> DataFrame:
    weight = F.greatest("size", F.lit(MIN_SET_WEIGHT))
    is_probe = F.col("is_probe")
    block_counts = postings.groupBy("token").agg(
        F.ceil(F.sum(F.when(is_probe, weight)) / block_shingles).alias("probe_blocks"),
        F.ceil(F.sum(weight) / block_shingles).alias("member_blocks"),
    )
    node_row, node_column = (
        F.pmod(F.xxhash64("node"), blocks)
        for blocks in ("probe_blocks", "member_blocks")
    )

    def make_cell(row: Column, column: Column) -> Column:
        return F.struct(row.alias("row"), column.alias("column"))

    member_cells = F.transform(
        F.sequence(F.lit(0), F.col("probe_blocks") - 1),
        lambda row: make_cell(row, node_column),
    )
    probe_cells = F.transform(
        F.sequence(F.lit(0), F.col("member_blocks") - 1),
        lambda col: make_cell(node_row, col),
    )
    cells = F.when(is_probe, F.array_union(member_cells, probe_cells)).otherwise(
        member_cells
    )
    tiled = join_summary(
        postings, block_counts.filter("probe_blocks > 0"), "token"
    ).select("*", F.inline(cells))
    return tiled.select(
        F.xxhash64("token", "row", "column").alias("tile"),
        "earlier",
        "node",
        "size",
        "group",
        (is_probe & (F.col("row") == node_row)).alias("probes"),
        (F.col("column") == node_column).alias("is_probed"),
        "is_probe",
    )


def _count_collisions(minhash: MinHash, batch: pa.RecordBatch) -> Iterator[Columns]:
    """Yield the rows of each tile that belong to a candidate pair. Probe rows list their candidates in `partners`."""
    batch = batch.sort_by([("tile", "ascending"), ("size", "ascending")])
    nodes = batch["node"].to_numpy()
    earlier = _coordinate_matrix(batch["earlier"], minhash.n_hashes)
    sketches = (
        flatten_binary(batch["sketch"])[0].view(SKETCH_TYPE).reshape(len(batch), -1)
    )
    pairs = [
        _filter_colliding_pairs(a, b, sketches, earlier, minhash.min_matches)
        for a, b in _iter_candidate_pairs(batch, minhash.percent)
    ]
    probes, partners = map(np.concatenate, zip(*pairs))
    rows = np.union1d(probes, partners)
    offsets = np.append(np.searchsorted(probes, rows), len(probes))
    yield {
        **{name: batch[name].take(rows) for name in ("tile", "node", "group")},
        "partners": pa.ListArray.from_arrays(offsets, nodes[partners]),
    }


def _coordinate_matrix(tokens: pa.Array, n_hashes: int) -> np.ndarray:
    """Build a matrix where two rows match at a coordinate if and only if they have the same full token there."""
    flat_tokens = tokens.flatten().to_numpy()
    rows = np.arange(len(tokens), dtype=np.int32)
    matrix = np.repeat(~rows[:, None], n_hashes, axis=1)
    parent_rows = np.repeat(rows, tokens.value_lengths().fill_null(0).to_numpy())
    matrix[parent_rows, flat_tokens >> VALUE_BITS] = np.unique(
        flat_tokens, return_inverse=True
    )[1]
    return matrix


def _iter_candidate_pairs(
    batch: pa.RecordBatch, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (probe, member) row indices in bounded batches, skipping pairs whose set sizes differ too much."""
    tiles, nodes, sizes, groups, probes, is_probed, is_probe = (
        batch[name].to_numpy(False)
        for name in ("tile", "node", "size", "group", "probes", "is_probed", "is_probe")
    )
    max_sizes = sizes * 100 // percent
    tile_starts = np.unique(tiles, return_inverse=True)[1] * (max_sizes.max() + 1)
    probe_rows = np.flatnonzero(probes)
    starts = np.searchsorted(
        tile_starts + sizes, (tile_starts - (-sizes * percent // 100))[probe_rows]
    )
    counts = (
        np.searchsorted(
            tile_starts + sizes, (tile_starts + max_sizes)[probe_rows], "right"
        )
        - starts
    )
    split_points = np.flatnonzero(np.diff(np.cumsum(counts) // PAIR_BATCH_SIZE)) + 1
    for chunk in np.split(np.arange(len(probe_rows)), split_points):
        a = np.repeat(probe_rows[chunk], counts[chunk])
        b = ranges(starts[chunk], counts[chunk])
        is_candidate = (
            is_probed[b]
            & (groups[a] != groups[b])
            & (~is_probe[b] | (nodes[a] < nodes[b]))
        )
        yield a[is_candidate], b[is_candidate]


def _filter_colliding_pairs(
    a: np.ndarray,
    b: np.ndarray,
    sketches: np.ndarray,
    earlier: np.ndarray,
    min_matches: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that first collide in this list and match on at least `min_matches` coordinates, indexed or not.

    A pair is pruned as soon as it has too many mismatches or shares the posting list of an earlier coordinate.
    """
    n_hashes = sketches.shape[1]
    mismatches = np.zeros(len(a), np.int64)
    for start in range(0, n_hashes, COORDINATE_BATCH_SIZE):
        values, token_ids = (
            matrix[:, start : start + COORDINATE_BATCH_SIZE].copy()
            for matrix in (sketches, earlier)
        )
        mismatches += np.count_nonzero(
            values.take(a, axis=0) != values.take(b, axis=0), axis=1
        )
        shares_earlier_list = (
            token_ids.take(a, axis=0) == token_ids.take(b, axis=0)
        ).any(axis=1)
        is_candidate = ~shares_earlier_list & (mismatches <= n_hashes - min_matches)
        a = a[is_candidate]
        b = b[is_candidate]
        mismatches = mismatches[is_candidate]
    return a, b


def _verify_candidates(minhash: MinHash, batch: pa.RecordBatch) -> Iterator[Columns]:
    batch = batch.sort_by([("tile", "ascending"), ("node", "ascending")])
    sets = minhash.shingle_sets(batch["text"])
    tiles = (
        slice(*bounds)
        for bounds in pairwise(run_offsets(batch["tile"].to_numpy()).tolist())
    )
    links = [
        link
        for tile in tiles
        for link in _spanning_links(batch[tile], sets[tile], minhash.percent)
    ]
    yield {"a": [a for a, _ in links], "b": [b for _, b in links]}


def _spanning_links(
    tile: pa.RecordBatch, shingles: list[np.ndarray], percent: int
) -> Iterator[tuple[int, int]]:
    """Verify a tile's candidate pairs by exact Jaccard similarity, skipping pairs that are already connected."""
    nodes = tile["node"].to_numpy()
    original_groups = tile["group"].to_numpy()
    groups = original_groups.copy()
    sizes = np.array([len(shingle_set) for shingle_set in shingles])
    distinct_shingles, shingle_ids = np.unique(
        np.concatenate(shingles), return_inverse=True
    )
    sets = np.split(shingle_ids, np.cumsum(sizes[:-1]))
    in_probe = np.zeros(len(distinct_shingles), bool)
    for probe, partner_nodes in enumerate(tile["partners"].to_numpy(False)):
        partners = np.searchsorted(nodes, partner_nodes)
        partners = partners[groups[partners] != groups[probe]]
        if not len(partners):
            continue
        in_probe[sets[probe]] = True
        hits = in_probe[
            np.concatenate([sets[partner] for partner in partners.tolist()])
        ]
        in_probe[sets[probe]] = False
        overlap = np.add.reduceat(
            hits, lengths_to_offsets(sizes[partners])[:-1], dtype=np.int64
        )
        for partner in partners[
            100 * overlap >= percent * (sizes[probe] + sizes[partners] - overlap)
        ].tolist():
            if groups[partner] != groups[probe]:
                groups[groups == groups[partner]] = groups[probe]
                yield original_groups[probe], original_groups[partner]
