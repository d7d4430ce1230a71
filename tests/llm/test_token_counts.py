"""Tests for counting tokens per document by scanning flat token files for separators."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from macroloom.llm import queries
from macroloom.llm.files import list_files
from macroloom.llm.token_counts import count_tokens
from tests.llm.inputs import table, count_values, with_conflicting_columns

SEPARATOR = 0x0101
FILES_SCHEMA = "path string, length long"


@pytest.mark.parametrize(
    "id_type, block_tokens", [("<u2", 1), ("<u2", 8), (">u4", 1000)]
)
def test_document_lengths_are_independent_of_block_size(
    spark, tmp_path, id_type, block_tokens
):
    # File name -> (lengths of terminated documents, number of trailing unterminated tokens).
    layouts = {
        "a": ([7, 0, 0, 5, 300, 1], 0),
        "b": ([0, 8], 20),
        "c": ([], 3),
        "d": ([], 0),
    }
    token_dir, expected = tmp_path / "token files #1 %41", Counter()
    token_dir.mkdir()
    for name, (lengths, n_trailing) in layouts.items():
        token_ids = []
        for index, length in enumerate(
            [*lengths, n_trailing] if n_trailing else lengths
        ):
            expected[name, index, len(token_ids), length, index < len(lengths)] += 1
            # When adjacent, these two IDs contain the separator's bytes across a token boundary.
            token_ids += [(0x0100, 0x0001)[n % 2] for n in range(length)] + [
                SEPARATOR
            ] * (index < len(lengths))
        (token_dir / name).write_bytes(np.array(token_ids, id_type).tobytes() + b"\x01")

    files_df = list_files(spark, str(token_dir))
    files_df = with_conflicting_columns(
        files_df.union(files_df).union(
            table(spark, [(None, 8), ("x", None)], FILES_SCHEMA)
        ),
        "first",
        "ends",
    )
    counts_df = count_tokens(files_df, SEPARATOR, id_type, block_tokens)
    assert (
        count_values(
            counts_df.withColumn("path", F.substring_index("path", "/", -1)), "*"
        )
        == expected
    )


def test_handles_empty_input_and_rejects_out_of_range_separator(spark):
    assert count_tokens(table(spark, [], FILES_SCHEMA), SEPARATOR).collect() == []
    with pytest.raises(ValueError, match="cannot be"):
        count_tokens(table(spark, [], FILES_SCHEMA), 70_000)


def test_query_reads_only_token_files_in_directory(spark, tmp_path):
    np.array([7, 8, queries.END_OF_TEXT_ID, 9], "<u2").tofile(tmp_path / "shard.bin")
    (tmp_path / "notes.txt").write_text("no tokens")
    lengths_df = queries.token_file_lengths(spark, str(tmp_path))
    assert count_values(lengths_df, "start", "n_tokens", "terminated") == Counter(
        [(0, 2, True), (3, 1, False)]
    )
