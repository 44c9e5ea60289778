"""Near-duplicate detection with SimHash (Charikar, 2002): texts that share most shingles get similar fingerprints.

Every row gets a result, including duplicate rows. Null, empty and blank texts have a fingerprint of zero and are
grouped as usual. A row with a null id still links other rows, but a group's id is null only if all of its ids are null.
"""

from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, isnull, min_by, struct, xxhash64

from locuslake.llm.gray_index import PAGE_SIZE, connecting_edges
from locuslake.llm.steps import deduplicate_by_key, stored, with_component_ids
from locuslake.llm.texts import encode_utf8

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_SHINGLES_PER_BATCH = 1 << 15


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash as a long. A bit is set if it is set in the XXH64 of more than half of the shingles.

    ASCII letters are lowercased. A text with fewer than `shingle_words` words is treated as a single shingle.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(encode_utf8(text))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id`, the smallest id in the document's connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Other columns are ignored.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return _group_fingerprints(fingerprints, max_distance, page_size).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing one with the smallest id. All columns are preserved."""
    doc_key = struct("doc_id", xxhash64(encode_utf8("text")).alias("text_hash"))
    fingerprints = docs.select(
        "doc_id",
        doc_key.alias("identity"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    groups = _group_fingerprints(fingerprints, max_distance, PAGE_SIZE).groupBy(
        "component"
    )
    canonical_keys = groups.agg(
        min_by("identity", struct(isnull("doc_id"), "identity")).alias("identity")
    )

    keyed_docs = docs.select(doc_key.alias("identity"), struct("*").alias("row"))
    deduplicated = deduplicate_by_key(keyed_docs, "identity")
    return deduplicated.join(canonical_keys, "identity", "left_semi").select("row.*")


def _group_fingerprints(
    fingerprints: DataFrame, max_distance: int, page_size: int
) -> DataFrame:
    fingerprints = stored(fingerprints)
    codes = fingerprints.select(col("fingerprint").alias("code")).distinct()
    return with_component_ids(
        fingerprints,
        connecting_edges(codes, max_distance, page_size),
        "fingerprint",
        "doc_id",
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for hashes in batched(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), _SHINGLES_PER_BATCH
    ):
        bit_counts += (
            np.unpackbits(np.array(hashes, ">u8").view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )
