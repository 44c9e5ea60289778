"""Round-trip tests that write documents of known lengths to flat token files and count their tokens."""

from collections import Counter
from urllib.parse import unquote

import numpy as np
import pytest

from locuslake.llm.token_counts import count_tokens, list_token_files
from tests.building import make_df
from tests.llm.corpora import with_conflicting_columns

SEPARATOR_TOKEN = 0x0102
# Two adjacent filler tokens contain the separator's byte sequence across the token boundary.
FILLER_TOKEN = 0x0201
DOC_LENGTHS_BY_FILE = {
    "a b%20.bin": [3, 0, 0, 3, 50, 7, 0],
    "open.bin": [4, 9],
    "endless.bin": [30],
    "empty.bin": [],
}
UNTERMINATED_FILES = {"open.bin", "endless.bin"}


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 4), (">u4", 1), ("<u2", 1 << 20)]
)
def test_document_lengths_round_trip_for_any_block_size(
    spark, tmp_path, dtype, block_tokens
):
    expected = []
    for file_name, lengths in DOC_LENGTHS_BY_FILE.items():
        tokens = []
        for ordinal, length in enumerate(lengths):
            is_terminated = (
                file_name not in UNTERMINATED_FILES or ordinal < len(lengths) - 1
            )
            expected.append((file_name, ordinal, len(tokens), length, is_terminated))
            tokens += [FILLER_TOKEN] * length + [SEPARATOR_TOKEN] * is_terminated
        (tmp_path / file_name).write_bytes(
            np.array(tokens, dtype).tobytes() + b"\x02" * (file_name == "open.bin")
        )

    files = list_token_files(spark, str(tmp_path))
    files_with_edge_cases = files.union(files).union(
        make_df(spark, "path string, length long", [(None, 8), ("file:/nowhere", None)])
    )
    rows = count_tokens(
        with_conflicting_columns(files_with_edge_cases),
        SEPARATOR_TOKEN,
        dtype,
        block_tokens,
    ).collect()
    assert Counter(
        (unquote(path.rpartition("/")[2]), *rest) for path, *rest in rows
    ) == Counter(expected)


def test_empty_file_list_returns_no_documents(spark):
    assert count_tokens(
        make_df(spark, "path string, length long", []), SEPARATOR_TOKEN
    ).isEmpty()
