"""Text scoring with a class-based bigram language model (Brown et al., 1992).

    P(word | previous word) = P(class of word | class of previous word) * P(word | its class)

Each text is tokenized into words, with A to Z lowercased, plus one end token. Exact word counts over all training
texts are kept in a table that grows with the corpus. Classes come from `word_classes`. Frequent words are clustered
individually. Rare words have too little context, so they are grouped by suffix, which also assigns a class to
out-of-vocabulary words. Emission probabilities use add-one smoothing, reserving one unseen word per class, and
transition probabilities are smoothed with a prior based on class size.

Null and empty texts contain only the end token. Duplicate rows are counted and scored separately. Ids do not affect
training or scoring.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
)

from locuslake.llm.arrays import extend_hashes, counts_to_offsets
from locuslake.llm.steps import stored
from locuslake.llm.texts import split_words, text_slices, encode_utf8
from locuslake.llm.word_classes import (
    BOUNDARY,
    NEIGHBOURS_SCHEMA,
    count_bigrams,
    exchange_classes,
)
from locuslake.operators.joins import balanced_join

SUFFIX_BYTES = 3
MIN_VOCAB_COUNT = 10

_SUFFIX_HASH_BITS = 11
_MAX_VOCAB_WORD_LENGTH = 40
_BANDS_PER_DOUBLING = 16
_MAX_BATCH_BYTES = 1 << 24


class UnitVocabulary(NamedTuple):
    """The clustering units, in id order: the boundary token, the suffix hash buckets, then each of `own_words`."""

    own_words: pa.BinaryArray

    @property
    def count(self) -> int:
        """The total number of units."""
        return 1 + (1 << _SUFFIX_HASH_BITS) + len(self.own_words)

    def of(self, words: pa.BinaryArray) -> np.ndarray:
        """Return the unit id of each word."""
        suffixes = pc.binary_slice(words, -SUFFIX_BYTES).dictionary_encode()
        codes = np.array(
            [int.from_bytes(suffix) for suffix in suffixes.dictionary.to_pylist()],
            np.uint64,
        )
        buckets = (
            extend_hashes(np.zeros_like(codes), codes)
            >> np.uint64(64 - _SUFFIX_HASH_BITS)
        ).astype(np.int32)
        word_ids = pc.index_in(words, self.own_words).fill_null(-1).to_numpy()
        return 1 + np.where(
            word_ids < 0,
            buckets[suffixes.indices.to_numpy()],
            (1 << _SUFFIX_HASH_BITS) + word_ids,
        )


@dataclass(frozen=True)
class ClassLanguageModel:
    """A trained model. `counts` holds the frequency `n` of each `word`, and `transitions` the class bigram counts."""

    counts: DataFrame
    units: UnitVocabulary
    classes: np.ndarray
    transitions: np.ndarray
    words_per_class: np.ndarray

    @classmethod
    def train(
        cls, docs: DataFrame, classes: int = 64, max_vocab: int = 4096, rounds: int = 10
    ) -> "ClassLanguageModel":
        """Train on the `text` column. Up to `max_vocab` of the most frequent words are clustered individually."""
        texts = docs.select(encode_utf8("text").alias("bytes"))
        partial_counts = texts.mapInArrow(_count_words, "word binary, n long")
        counts = stored(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
        units = UnitVocabulary(
            _most_frequent_words(counts.filter(col("n") >= MIN_VOCAB_COUNT), max_vocab)[
                "word"
            ].combine_chunks()
        )
        bigrams = texts.mapInArrow(
            lambda batches: _count_bigrams(batches, units), NEIGHBOURS_SCHEMA
        )
        assignment, transitions = exchange_classes(
            bigrams, units.count, classes, rounds
        )

        def count_words_per_class(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                class_ids, sizes = np.unique(
                    assignment[units.of(batch["word"])], return_counts=True
                )
                yield pa.record_batch({"class": class_ids, "n": sizes})

        by_class = (
            counts.select("word")
            .mapInArrow(count_words_per_class, "class long, n long")
            .groupBy("class")
        )
        class_counts = by_class.sum("n").collect()
        words_per_class = np.array(
            [dict(class_counts).get(class_id, 0) for class_id in range(classes)]
        )
        return cls(counts, units, assignment, transitions, words_per_class)

    @property
    def tokens(self) -> int:
        """The number of training tokens, including end tokens."""
        return int(self.transitions.sum())

    def score(self, docs: DataFrame, max_cached_words: int = 500_000) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score`, `score` and `perplexity` for each row.

        `score` is the text's log10 probability, and `base_score` is the same under an add-one unigram model. Each task
        caches the counts of up to `max_cached_words` frequent words. The rest are looked up with a join, so the cache
        size does not affect the results.
        """
        cache = _most_frequent_words(self.counts, max_cached_words)
        units = self.units
        classes = self.classes
        log_factors = self._log_steps()

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in text_slices(batch["bytes"], _MAX_BATCH_BYTES):
                    yield _partial_scores(
                        batch["bytes"][chunk], cache, units, classes, log_factors
                    ).append_column("doc_id", batch["doc_id"][chunk])

        schema = "n_tokens long, known long, log_counts double, log_steps double, uncached array<binary>, doc_id long"
        partial = docs.select(
            col("doc_id").cast("long"), encode_utf8("text").alias("bytes")
        ).mapInArrow(score_batches, schema)
        partial = stored(partial.withColumn("row", monotonically_increasing_id()))
        uncached_counts = balanced_join(
            partial.select("row", explode("uncached").alias("word")),
            self.counts,
            "word",
        )
        agg_exprs = F.count("*").alias("more_known"), F.sum(log10(col("n") + 1)).alias(
            "more_logs"
        )
        uncached_totals = uncached_counts.groupBy("row").agg(*agg_exprs)
        joined = (
            partial.drop("uncached")
            .join(uncached_totals, "row", "left")
            .fillna(0, ["more_known", "more_logs"])
        )

        end_count = int(self.transitions[BOUNDARY].sum())
        vocab_size = int(self.words_per_class.sum()) + bool(end_count)
        log_counts = col("log_counts") + col("more_logs")
        base_score = (
            log_counts
            + float(np.log10(end_count + 1))
            - col("n_tokens") * float(np.log10(self.tokens + vocab_size + 1))
        )
        score = log_counts + col("log_steps")
        return joined.select(
            "doc_id",
            "n_tokens",
            (col("known") + col("more_known") + min(end_count, 1)).alias("n_known"),
            lit(self.tokens).cast("long").alias("train_tokens"),
            base_score.alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
        )

    def _log_steps(self) -> np.ndarray:
        """Return log10(word probability / (word count + 1)), indexed by previous class and current class."""
        class_totals = self.transitions.sum(axis=1)
        prior = len(class_totals) * (class_totals + 1) / (class_totals + 1).sum()
        emission_totals = class_totals + self.words_per_class + 1
        emission_totals[BOUNDARY] = 1
        return np.log10(
            (self.transitions + prior)
            / (class_totals + len(class_totals))[:, None]
            / emission_totals
        )


def _most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return up to `limit` top words, sorted by word. Takes whole frequency bands to avoid sorting the vocabulary."""
    eligible = counts.filter(length("word") <= _MAX_VOCAB_WORD_LENGTH)
    band = floor(_BANDS_PER_DOUBLING * log2("n"))
    band_sizes = sorted(eligible.groupBy(band).count().collect(), reverse=True)
    running_totals = accumulate(size for _, size in band_sizes)
    cutoff_band = next(
        (
            band_id
            for (band_id, _), total in zip(band_sizes, running_totals)
            if total > limit
        ),
        -1,
    )
    return eligible.filter(band > cutoff_band).toArrow().sort_by("word")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_slices(batch["bytes"], _MAX_BATCH_BYTES):
            yield pa.record_batch(
                split_words(batch["bytes"][chunk])[0].value_counts().flatten(),
                ["word", "n"],
            )


def _count_bigrams(
    batches: Iterator[pa.RecordBatch], units: UnitVocabulary
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_slices(batch["bytes"], _MAX_BATCH_BYTES):
            words, text_indices = split_words(batch["bytes"][chunk])
            yield count_bigrams(
                _build_unit_sequence(
                    words.dictionary_encode(),
                    text_indices,
                    chunk.stop - chunk.start,
                    units,
                )
            )


def _build_unit_sequence(
    words: pa.DictionaryArray,
    text_indices: np.ndarray,
    num_texts: int,
    units: UnitVocabulary,
) -> np.ndarray:
    """Return the unit ids of all words in order, with a boundary token before, between and after the texts."""
    sequence = np.full(len(words) + num_texts + 1, BOUNDARY, np.int32)
    sequence[np.arange(1, len(words) + 1) + text_indices] = units.of(words.dictionary)[
        words.indices.to_numpy()
    ]
    return sequence


def _partial_scores(
    texts: pa.BinaryArray,
    cache: pa.Table,
    units: UnitVocabulary,
    classes: np.ndarray,
    log_factors: np.ndarray,
) -> pa.RecordBatch:
    """Compute each text's score components, excluding the counts of its `uncached` words."""
    (words, text_indices), num_texts = split_words(texts), len(texts)
    words = words.dictionary_encode()
    token_counts = np.bincount(text_indices, minlength=num_texts) + 1
    class_ids = classes[_build_unit_sequence(words, text_indices, num_texts, units)]
    counts = (
        cache["n"]
        .take(pc.index_in(words.dictionary, cache["word"]))
        .fill_null(0)
        .to_numpy()
    )
    is_uncached = (counts == 0)[words.indices.to_numpy()]
    cache_misses = np.bincount(text_indices[is_uncached], minlength=num_texts)
    columns = {
        "n_tokens": token_counts,
        "known": token_counts - 1 - cache_misses,
        "log_counts": np.bincount(
            text_indices, np.log10(counts + 1)[words.indices.to_numpy()], num_texts
        ).astype(np.float64),
        "log_steps": np.add.reduceat(
            log_factors[class_ids[:-1], class_ids[1:]],
            counts_to_offsets(token_counts)[:-1],
        ),
        "uncached": pa.ListArray.from_arrays(
            counts_to_offsets(cache_misses),
            words.filter(is_uncached).dictionary_decode(),
        ),
    }
    return pa.record_batch(columns)
