"""Exact substring deduplication of a corpus, using a sparse suffix array built by prefix doubling.

A byte is removed if it lies in a window of `min_bytes` bytes that also occurs at any other position, in the same
document or another (Lee et al., "Deduplicating training data makes language models better", 2022). The result is exact:

1. Only the suffixes that start at a phrase boundary (see `phrases`) are sorted, four or five per window.
2. `prefix_doubling` ranks them. A prefix that is still repeated at `min_bytes` bytes is removed entirely.
3. Windows at the boundary of a repeat remain unresolved ("open"). A pair of ranks identifies the core of each, and
   `loose_ends` compares the remaining bytes of windows that share a core.

Repeats below the removal threshold can optionally be reported. The corpus is then searched at the shorter length, and
the matches are searched again at `min_bytes`. Both passes deduplicate identical texts by SHA-256 before sorting.

Null texts are treated as empty, and texts are never truncated. Every row is a separate document regardless of its id,
so duplicate rows count as repeats of each other.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
)

from locuslake.llm.arrays import (
    structs_to_numpy,
    to_list_array,
    counts_to_offsets,
    to_binary_array,
    concat_ranges,
    to_struct_array,
)
from locuslake.llm.loose_ends import CORE_KEYS, ENDS_PER_TASK, find_unique_windows
from locuslake.llm.phrases import MINIMIZER_DTYPE, PhraseSegmenter
from locuslake.llm.prefix_doubling import LEVEL_SHIFT, find_repeated_prefixes
from locuslake.llm.steps import stored, materialize_result
from locuslake.llm.texts import text_slices, encode_utf8
from locuslake.operators.joins import balanced_join

MIN_BYTES = 400

# Documents are concatenated into chunks of this size so that processing can be vectorized over large arrays.
_CHUNK_BYTES = 1 << 19
# A chunk stays compressed on disk and in shuffles.
_CODEC = "zstd"
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_RUN_SCHEMA = "phrases int, first_rank long, last_rank long, start int, count int, head int, core int, open boolean"


def find_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    ends_per_task: int = ENDS_PER_TASK,
    report_bytes: int | None = None,
) -> DataFrame:
    """Add `spans`, the maximal removed byte ranges (`start`, `end`), and `kept`, the remaining bytes, to each document.

    Setting `report_bytes` also adds `repeats`, the maximal ranges covered by repeats of at least that length, whether
    or not they are removed. Existing columns with the same names as the added ones are replaced.
    """
    span_names = ["spans"] if report_bytes is None else ["spans", "repeats"]
    passthrough_cols = [
        col("row")[name].alias(name) for name in docs.drop(*span_names, "kept").columns
    ]
    span_cols = [
        coalesce(name, array().cast(_SPANS_SCHEMA)).alias(name) for name in span_names
    ]
    remaining_bytes = coalesce(
        _remove_spans(whole_characters=False), encode_utf8("row.text")
    ).alias("kept")
    return _with_spans(docs, min_bytes, ends_per_task, report_bytes).select(
        *passthrough_cols, *span_cols, remaining_bytes
    )


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove repeated passages from `text`. A multi-byte character is dropped if any of its bytes is removed."""
    text = coalesce(_remove_spans(whole_characters=True).cast("string"), "row.text")
    columns = [
        (text if name == "text" else col("row")[name]).alias(name)
        for name in docs.columns
    ]
    return _with_spans(docs, min_bytes, ENDS_PER_TASK).select(*columns)


def _with_spans(
    docs: DataFrame, min_bytes: int, ends_per_task: int, report_bytes: int | None = None
) -> DataFrame:
    """Join each input `row` to its `spans` and, if requested, its `repeats`. Each is null when there are none."""
    if min_bytes < 3:
        raise ValueError("min_bytes must be at least 3.")
    if report_bytes is not None and not 3 <= report_bytes <= min_bytes:
        raise ValueError("report_bytes must be from 3 to min_bytes.")
    doc_key = expr(
        "struct(bigint(doc_id) AS id, xxhash64(text) AS text_hash) AS identity"
    )
    texts = docs.select(doc_key, encode_utf8("text").alias("bytes")).filter(
        length("bytes") >= (report_bytes or min_bytes)
    )
    if report_bytes is None:
        search = partial(_find_spans, texts, PhraseSegmenter(min_bytes), ends_per_task)
    else:
        search = partial(
            _find_repeats_and_spans,
            texts,
            PhraseSegmenter(report_bytes),
            PhraseSegmenter(min_bytes),
            ends_per_task,
        )
    spans = materialize_result(docs.sparkSession, search)
    return docs.select(doc_key, struct("*").alias("row")).join(
        spans, "identity", "left"
    )


def _find_repeats_and_spans(
    texts: DataFrame, short: PhraseSegmenter, long: PhraseSegmenter, ends_per_task: int
) -> DataFrame:
    """Find short repeats, then search only those ranges for long repeats.

    Each occurrence of a long repeat lies within one range of short repeats, and no two of those ranges are adjacent.
    """
    repeats = materialize_result(
        texts.sparkSession,
        partial(_find_spans_with_exact_dedup, texts, short, ends_per_task),
    )
    span_length = col("end") - col("start")
    candidate_spans = (
        texts.join(repeats, "identity")
        .select("*", inline("spans"))
        .filter(span_length >= long.window)
    )
    passages = candidate_spans.select(
        col("identity").withField("start", col("start")).alias("identity"),
        substring("bytes", col("start") + 1, span_length).alias("bytes"),
    )
    passage_spans = _find_spans_with_exact_dedup(
        stored(passages), long, ends_per_task
    ).select("identity", inline("spans"))
    absolute_span = struct(
        *(
            (col("identity.start") + col(bound)).alias(bound)
            for bound in ("start", "end")
        )
    )
    spans_by_doc = passage_spans.groupBy(
        col("identity").dropFields("start").alias("identity")
    )
    spans = spans_by_doc.agg(sort_array(collect_list(absolute_span)).alias("spans"))
    return repeats.withColumnRenamed("spans", "repeats").join(spans, "identity", "left")


def _find_spans_with_exact_dedup(
    texts: DataFrame, phrasing: PhraseSegmenter, ends_per_task: int
) -> DataFrame:
    """Find repeated spans, marking exact duplicates as repeated in full.

    One text per duplicate group is still searched, since other texts may share a substring with it.
    """
    full_span = (
        array(struct(lit(0), length("bytes"))).cast(_SPANS_SCHEMA).alias("spans")
    )
    digests = stored(
        texts.select("identity", unhex(sha2("bytes", 256)).alias("digest"), full_span)
    )
    groups = digests.groupBy("digest").agg(
        F.count("*").alias("n"), F.min("identity").alias("first")
    )
    duplicates = stored(
        balanced_join(digests, stored(groups.filter("n > 1")), "digest")
        .drop("digest", "n")
        .distinct()
    )
    non_canonical = duplicates.filter(col("identity") != col("first"))
    spans = _find_spans(
        texts.join(non_canonical, "identity", "left_anti"), phrasing, ends_per_task
    )
    return spans.join(duplicates, "identity", "left_anti").unionByName(
        duplicates.drop("first")
    )


def _find_spans(
    texts: DataFrame, phrasing: PhraseSegmenter, ends_per_task: int
) -> DataFrame:
    chunks = stored(_build_chunks(texts, phrasing))
    classified = materialize_result(
        texts.sparkSession, partial(_classify_runs_by_rank, chunks, phrasing)
    )
    unique_windows = find_unique_windows(
        _runs_to_compare(chunks, classified, phrasing.window), ends_per_task
    )

    def resolve_spans(chunk: pa.Table, unique_windows: pa.Table) -> pa.Table:
        offsets = chunk["offsets"][0].values.to_numpy()
        doc_keys = chunk["identities"][0].values
        confirmed, runs = (
            structs_to_numpy(chunk[name][0].values) for name in ("certain", "open_runs")
        )
        windows = concat_ranges(runs["start"], runs["count"])
        repeated = windows[
            ~np.isin(
                windows,
                pc.list_flatten(unique_windows["starts"]).to_numpy(),
                kind="table",
            )
        ]
        starts = np.append(confirmed["start"], repeated)
        ends = np.append(confirmed["end"], repeated + phrasing.window)
        starts, ends = _merge_ranges(starts, ends, offsets)
        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        affected_docs, counts = np.unique(doc_indices, return_counts=True)
        spans = to_list_array(
            to_struct_array(
                start=starts - offsets[doc_indices], end=ends - offsets[doc_indices]
            ),
            counts,
        )
        return pa.table({"identity": doc_keys.take(affected_docs), "spans": spans})

    cogrouped = (
        classified.drop("settled_runs")
        .groupBy("chunk")
        .cogroup(unique_windows.groupBy("chunk"))
    )
    key_type = texts.schema["identity"].dataType
    doc_spans = cogrouped.applyInArrow(
        resolve_spans, f"identity {key_type.simpleString()}, spans {_SPANS_SCHEMA}"
    )
    return doc_spans.distinct()


def _build_chunks(texts: DataFrame, phrasing: PhraseSegmenter) -> DataFrame:
    key_type = texts.schema["identity"].dataType

    def pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["bytes"], _CHUNK_BYTES)
        ):
            content = b"".join(rows["bytes"].to_pylist())
            columns = {
                "identities": to_list_array(
                    to_struct_array(
                        **dict(zip(key_type.names, rows["identity"].flatten()))
                    )
                ),
                "offsets": to_list_array(
                    counts_to_offsets(pc.binary_length(rows["bytes"]).to_numpy())
                ),
                "minimizers": to_binary_array(phrasing.minimizers(content)),
                "bytes": [pa.compress(content, _CODEC, asbytes=True)],
            }
            yield pa.record_batch(columns)

    schema = f"identities array<{key_type.simpleString()}>, offsets array<long>, minimizers binary, bytes binary"
    return texts.mapInArrow(pack_chunks, schema).withColumn(
        "chunk", monotonically_increasing_id()
    )


def _read_chunk_layout(
    chunk: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.frombuffer(chunk["minimizers"][0].as_py(), MINIMIZER_DTYPE),
        chunk["offsets"][0].values.to_numpy(),
    )


def _decompress_chunk(chunk: pa.Table | pa.RecordBatch) -> bytes:
    return pa.decompress(
        chunk["bytes"][0].as_py(),
        chunk["offsets"][0].values[-1].as_py(),
        _CODEC,
        asbytes=True,
    )


def _extract_phrases(chunks: DataFrame, phrasing: PhraseSegmenter) -> DataFrame:
    """Return one row per phrase. `width` is the distance to the next phrase, which overlaps it by one n-gram."""

    def split_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            content, (positions, starts, ends) = _decompress_chunk(
                chunk
            ), phrasing.phrases(*_read_chunk_layout(chunk))
            columns = {
                "chunk": pa.repeat(chunk["chunk"][0], len(positions)),
                "position": positions.astype(np.int32),
                "width": (ends - starts - phrasing.gram).astype(np.int32),
                "symbol": pa.array(
                    [content[a:b] for a, b in zip(starts.tolist(), ends.tolist())],
                    pa.binary(),
                ),
            }
            yield pa.record_batch(columns)

    return chunks.drop("identities").mapInArrow(
        split_phrases, "chunk long, position int, width int, symbol binary"
    )


def _classify_runs_by_rank(chunks: DataFrame, phrasing: PhraseSegmenter) -> DataFrame:
    """Return each chunk's confirmed repeated spans (`certain`) and its runs that have a repeated core.

    Runs fully covered by a confirmed span are in `settled_runs`, and the rest are in `open_runs`.
    """
    min_width = phrasing.window - phrasing.gram
    packs, seams = find_repeated_prefixes(_extract_phrases(chunks, phrasing), min_width)

    def classify_runs(chunk: pa.Table, packs: pa.Table) -> pa.Table:
        prefixes, (minimizers, offsets) = seams.prefixes(packs), _read_chunk_layout(
            chunk
        )
        positions, phrase_starts, _ = phrasing.phrases(minimizers, offsets)
        long_prefixes = prefixes[prefixes["width"] >= min_width]
        starts = phrase_starts[np.searchsorted(positions, long_prefixes["position"])]
        starts, ends = _merge_ranges(
            starts, starts + long_prefixes["width"] + phrasing.gram, offsets
        )

        runs = _rank_runs(prefixes, minimizers, offsets, phrasing)
        covered_until = np.append(0, ends)[
            np.searchsorted(starts, runs["start"], "right")
        ]
        is_open = covered_until < runs["start"] + runs["count"] - 1 + phrasing.window
        run_structs = to_struct_array(**runs, open=is_open)
        columns = {
            "certain": to_list_array(to_struct_array(start=starts, end=ends)),
            "open_runs": to_list_array(run_structs.filter(is_open)),
            "settled_runs": to_list_array(run_structs.filter(~is_open)),
        }
        return pa.table(
            {name: chunk[name] for name in ("chunk", "identities", "offsets")} | columns
        )

    schema = f"""chunk long, identities {chunks.schema["identities"].dataType.simpleString()}, offsets array<long>,
        certain {_SPANS_SCHEMA}, open_runs array<struct<{_RUN_SCHEMA}>>, settled_runs array<struct<{_RUN_SCHEMA}>>"""
    return (
        chunks.drop("bytes")
        .groupBy("chunk")
        .cogroup(packs.groupBy("chunk"))
        .applyInArrow(classify_runs, schema)
    )


def _rank_runs(
    prefixes: np.ndarray,
    minimizers: np.ndarray,
    offsets: np.ndarray,
    phrasing: PhraseSegmenter,
) -> dict[str, np.ndarray]:
    """Key each run's core by the ranks of the two longest prefixes aligned with its start and end.

    Only runs for which both prefixes are repeated are returned.
    """
    lookup_keys = prefixes["rank"] >> LEVEL_SHIFT << 32 | prefixes["position"]
    order = np.argsort(lookup_keys)
    lookup_keys, ranks = np.append(-1, lookup_keys[order]), np.append(
        -1, prefixes["rank"][order]
    )

    def lookup_rank(level: np.ndarray, position: np.ndarray) -> np.ndarray:
        nearest = (
            np.searchsorted(lookup_keys, query_keys := level << 32 | position, "right")
            - 1
        )
        return np.where(lookup_keys[nearest] == query_keys, ranks[nearest], -1)

    runs = phrasing.runs(minimizers, offsets)
    phrase_counts = runs.last_cut - runs.first_cut
    level = np.log2(phrase_counts).astype(np.int64)
    first_rank = lookup_rank(level, runs.first_cut)
    last_rank = lookup_rank(level, runs.last_cut - (1 << level))
    head_length = runs.core_start - runs.start
    core_length = runs.core_end - runs.core_start
    extent = {
        "start": runs.start,
        "count": runs.count,
        "head": head_length,
        "core": core_length,
    }
    core_key = dict(
        zip(
            CORE_KEYS,
            [phrase_counts.astype(np.int32), first_rank, last_rank],
            strict=True,
        )
    )
    fields = core_key | {
        name: values.astype(np.int32) for name, values in extent.items()
    }
    return {
        name: values[(first_rank >= 0) & (last_rank >= 0)]
        for name, values in fields.items()
    }


def _runs_to_compare(
    chunks: DataFrame, classified: DataFrame, window: int
) -> DataFrame:
    """Return open runs and settled runs that share a core with one, adding the bytes around the core as `ends`."""
    open_runs, settled_runs = (
        classified.select("chunk", inline(name))
        for name in ("open_runs", "settled_runs")
    )
    matching_runs = balanced_join(
        settled_runs,
        stored(open_runs.select(*CORE_KEYS).distinct()),
        CORE_KEYS,
        "left_semi",
    )

    def add_ends(runs: pa.Table, chunk: pa.Table) -> pa.Table:
        content = _decompress_chunk(chunk)
        start, count, head, core = (
            runs[name].to_numpy() for name in ("start", "count", "head", "core")
        )
        bounds = np.stack(
            [start, start + head, start + head + core, start + count - 1 + window],
            axis=1,
        ).tolist()
        return runs.append_column(
            "ends",
            pa.array(
                [content[a:b] + content[c:d] for a, b, c, d in bounds], pa.binary()
            ),
        )

    contents = chunks.select("chunk", "offsets", "bytes")
    cogrouped = (
        open_runs.unionByName(matching_runs)
        .groupBy("chunk")
        .cogroup(contents.groupBy("chunk"))
    )
    return cogrouped.applyInArrow(add_ends, f"chunk long, {_RUN_SCHEMA}, ends binary")


def _remove_spans(whole_characters: bool) -> Column:
    """Return the bytes of a row's text with its spans removed, or null if it has no spans."""

    def strip_spans(text: bytes, spans: list[dict]) -> bytes:
        bounds = [0, *(bound for span in spans for bound in span.values()), len(text)]
        segments = [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        return b"".join(
            segment.decode(errors="ignore").encode() if whole_characters else segment
            for segment in segments
        )

    @arrow_udf("binary")
    def strip_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                strip_spans(text, row_spans) if row_spans else None
                for text, row_spans in rows
            ],
            pa.binary(),
        )

    return strip_spans_udf(when(isnotnull("spans"), encode_utf8("row.text")), "spans")


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort ranges and merge those that overlap, or that are adjacent within the same text."""
    starts = np.sort(starts).astype(np.int64)
    ends = np.sort(ends).astype(np.int64)
    breaks = np.flatnonzero(starts[1:] >= ends[:-1])
    breaks = breaks[
        (starts[breaks + 1] > ends[breaks]) | np.isin(ends[breaks], offsets)
    ]
    return np.concatenate([starts[:1], starts[breaks + 1]]), np.concatenate(
        [ends[breaks], ends[-1:]]
    )
