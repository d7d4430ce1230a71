"""Assign ids to the nodes of a vocabulary's trie without holding the trie in any single task.

In sorted order, a word shares the nodes of its common prefix with the previous word, and its remaining nodes are new.
Each task therefore scans one range partition of the sorted words with a stack. A node that spans two partitions is a
prefix of the later one's lower bound; these few nodes are assigned ids up front, which all tasks reuse.
"""

from collections.abc import Iterator, Sequence
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from macroloom.llm.ordering import range_partition_id, sample_range_bounds
from macroloom.llm.tasks import limit_arrow_batch_size

ROOT = 0
NODE_IDS_PER_RANGE = 1 << 40

# Maximum length of a range bound in code points, which limits the data sent to every task.
START_LENGTH = 256

Path = tuple[str, list[int]]


def assign_node_ids(
    words: DataFrame, spelling: Column, nodes_col: str, rank_col: str
) -> DataFrame:
    """Append `nodes_col`, whose element i is the node id of the first i code points of `spelling`, and `rank_col`.

    Two node ids are equal if and only if their prefixes are. Ranks are not consecutive, but increase with `spelling` in
    code point order. Spellings must be distinct and non-null. Time and space are linear in their length.
    """
    range_key = F.left(spelling, F.lit(START_LENGTH))
    bounds = sample_range_bounds(words, range_key) or [""]
    boundary_assigner = _NodeIdAssigner(ROOT + 1)
    boundary_paths = [(bound, boundary_assigner.path(bound)) for bound in bounds]

    def assign_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assigners: dict[int, _NodeIdAssigner] = {}
        for batch in batches:
            paths, ranks = [], []
            for word, range_id in zip(
                batch["_spelling"].to_pylist(), batch["_range"].to_numpy().tolist()
            ):
                if range_id not in assigners:
                    assigners[range_id] = _NodeIdAssigner(
                        (range_id + 1) * NODE_IDS_PER_RANGE,
                        boundary_paths[range_id : range_id + 2],
                    )
                paths.append(assigners[range_id].path(word))
                ranks.append(assigners[range_id].take(1).start)
            passthrough = batch.drop_columns(["_spelling", "_range"])
            with_nodes = passthrough.append_column(
                nodes_col, pa.array(paths, pa.list_(pa.int64()))
            )
            yield with_nodes.append_column(rank_col, pa.array(ranks, pa.int64()))

    limit_arrow_batch_size(words.sparkSession)
    with_range = words.withColumns(
        {
            "_spelling": spelling,
            "_range": range_partition_id(range_key, bounds, "string"),
        }
    )
    ordered = with_range.repartitionById(len(bounds), "_range").sortWithinPartitions(
        "_spelling"
    )
    return ordered.mapInArrow(
        assign_ids,
        words.schema[:].add(nodes_col, ArrayType(LongType())).add(rank_col, LongType()),
    )


class _NodeIdAssigner:
    """Assigns node ids, starting at `first`, to words in ascending order. Nodes on `known_paths` keep their ids."""

    def __init__(self, first: int, known_paths: Sequence[Path] = ()) -> None:
        self._unused, self._known = first, known_paths
        self._last: Path = ("", [ROOT])

    def take(self, count: int) -> range:
        """Allocate `count` ids greater than all previously allocated ids."""
        self._unused += count
        return range(self._unused - count, self._unused)

    def path(self, word: str) -> list[int]:
        """Return the node ids from the root to `word`, allocating new ids as needed."""
        prefixes = (
            nodes[: len(commonprefix((word, other))) + 1]
            for other, nodes in (self._last, *self._known)
        )
        nodes = max(prefixes, key=len)
        nodes.extend(self.take(len(word) + 1 - len(nodes)))
        self._last = (word, nodes)
        return nodes
