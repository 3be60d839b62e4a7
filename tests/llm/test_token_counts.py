"""Test that documents in flat token files are detected regardless of block boundaries."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import substring_index, url_decode

from ontime.llm.token_counts import count_tokens
from tests.llm.support import sort_rows, collect_sorted_tuples

END = 0x0101


def write_tokens(path, lengths, tail_length, dtype):
    """Write a token file in which the END byte pattern also spans token boundaries, and return the expected rows."""
    tokens, expected = [], []
    for ordinal, (length, terminated) in enumerate(
        [(length, True) for length in lengths]
        + [(tail_length, False)] * (tail_length > 0)
    ):
        expected.append((path.name, ordinal, len(tokens), length, terminated))
        tokens += ([0x0100, 0x0001] * length)[:length] + [END] * terminated
    path.write_bytes(np.array(tokens, dtype).tobytes())
    return expected


@pytest.mark.parametrize(
    "dtype, block_tokens", [("<u2", 1), ("<u2", 7), (">u4", 64), ("<u2", 1 << 20)]
)
def test_counts_tokens_across_block_boundaries(spark, tmp_path, dtype, block_tokens):
    files = {
        "mixed 100%.bin": (Random(0).choices(range(15), k=60), 0),
        "long.bin": ([0, 0, 1500, 6, 6, 0], 20),
        "no_end.bin": ([], 30),
        "empty.bin": ([], 0),
    }
    expected = [
        row
        for name, layout in files.items()
        for row in write_tokens(tmp_path / name, *layout, dtype)
    ]
    counts_df = count_tokens(spark, str(tmp_path), END, dtype, block_tokens)
    assert collect_sorted_tuples(
        counts_df.withColumn("file", url_decode(substring_index("file", "/", -1)))
    ) == sort_rows(expected)


def test_ignores_trailing_partial_token(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(np.array([5, END], "<u2").tobytes() + b"\7")
    (tmp_path / "crumb.bin").write_bytes(b"\7")
    assert collect_sorted_tuples(
        count_tokens(spark, str(tmp_path), END), "n_tokens", "terminated"
    ) == [(1, True)]


def test_empty_directory(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), END).count() == 0
