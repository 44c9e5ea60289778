"""Tokenization of texts into sentences of normalized, dictionary-encoded words."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from locuslake.llm.arrays import counts_to_offsets, concat_ranges, run_start_mask
from locuslake.llm.texts import split_words, text_slices

# Sentences and words that exceed these limits are split.
MAX_SENTENCE_WORDS = 16
MAX_WORD_CHARACTERS = 48
# Minimum number of consecutive single letters that are merged into one word.
MIN_SPELLED_LETTERS = 4

_MAX_BATCH_BYTES = 1 << 21
_NON_WORD_PATTERN = regex.compile(r"[^\p{L}\p{N}\p{M}\s]+")
_WORD_CHUNK_PATTERN = regex.compile(rf"\S{{1,{MAX_WORD_CHARACTERS}}}")
_SENTENCE_TERMINATORS = (b".", b"!", b"?")


class Sentences(NamedTuple):
    """A sparse sentence-word matrix.

    `words` is the vocabulary, `sentence` and `word` hold the distinct (sentence id, word id) pairs, and `text` maps
    each sentence to its source text.
    """

    words: list[str]
    sentence: np.ndarray
    word: np.ndarray
    text: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word `values` over the distinct words of each sentence."""
        return np.bincount(self.sentence, values[self.word], len(self.text))


def tokenize_sentences(texts: pa.BinaryArray) -> Sentences:
    """Split texts into sentences of lowercase words, removing all punctuation, including within words.

    A sentence ends with `.`, `!`, `?` or a newline.
    """
    tokens, text_ids = split_words(pc.replace_substring(texts, "\n", ". "))
    tokens = tokens.dictionary_encode()
    token_ids = tokens.indices.to_numpy()
    ends_sentence = pc.is_in(
        pc.binary_slice(tokens.dictionary, -1), pa.array(_SENTENCE_TERMINATORS)
    ).to_numpy(zero_copy_only=False)
    starts_sentence = run_start_mask(text_ids)
    starts_sentence[1:] |= ends_sentence[token_ids[:-1]]

    normalized, counts = _normalize_tokens(tokens.dictionary.to_pylist())
    word_ids = normalized.indices.to_numpy()[
        concat_ranges(counts_to_offsets(counts)[token_ids], counts[token_ids])
    ]
    sentence_ids = np.repeat(np.cumsum(starts_sentence), counts[token_ids])
    text_ids = np.repeat(text_ids, counts[token_ids])
    vocabulary = _join_spelled_words(normalized.dictionary, word_ids, sentence_ids)

    starts_sentence = run_start_mask(sentence_ids)
    positions = (
        np.arange(len(word_ids))
        - np.flatnonzero(starts_sentence)[np.cumsum(starts_sentence) - 1]
    )
    starts_sentence = positions % MAX_SENTENCE_WORDS == 0
    pairs = np.sort((np.cumsum(starts_sentence) - 1) << 32 | word_ids)
    pairs = pairs[run_start_mask(pairs)]
    return Sentences(
        vocabulary, pairs >> 32, pairs & 0xFFFFFFFF, text_ids[starts_sentence]
    )


def tokenize_sentences_in_batches(texts: pa.BinaryArray) -> Sentences:
    """Run `tokenize_sentences` in batches to reduce peak memory, and merge the results."""
    word_to_id = {}
    batches = [np.zeros((3, 0), np.int32)]
    num_sentences = 0
    for batch_slice in text_slices(texts, _MAX_BATCH_BYTES):
        batch = tokenize_sentences(texts[batch_slice])
        global_ids = np.fromiter(
            (word_to_id.setdefault(word, len(word_to_id)) for word in batch.words),
            np.int32,
        )
        batches.append(
            (
                batch.sentence.astype(np.int32) + num_sentences,
                global_ids[batch.word],
                batch.text + batch_slice.start,
            )
        )
        num_sentences += len(batch.text)
    return Sentences(list(word_to_id), *map(np.concatenate, zip(*batches)))


def _normalize_tokens(tokens: Sequence[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the normalized words and the number of words per token, which is almost always one."""
    lines = _NON_WORD_PATTERN.sub(
        "", b"\n".join(tokens).decode(errors="replace").lower()
    ).split("\n")[: len(tokens)]
    words, counts = [], np.ones(len(tokens), np.int64)
    for index, line in enumerate(lines):
        if line.isalnum() and len(line) <= MAX_WORD_CHARACTERS:
            words.append(line)
        else:
            words += (token_words := _WORD_CHUNK_PATTERN.findall(line))
            counts[index] = len(token_words)
    return pa.array(words, pa.string()).dictionary_encode(), counts


def _join_spelled_words(
    dictionary: pa.StringArray, word_ids: np.ndarray, sentence_ids: np.ndarray
) -> list[str]:
    """Merge runs of single letters into words, updating `word_ids` in place. Return the extended vocabulary."""
    vocabulary = dictionary.to_pylist()
    is_single_letter = pc.equal(pc.utf8_length(dictionary), 1).to_numpy(
        zero_copy_only=False
    )[word_ids]
    starts = np.flatnonzero(
        run_start_mask(is_single_letter) | run_start_mask(sentence_ids)
    )
    stops = np.append(starts[1:], len(word_ids))[: len(starts)]
    is_spelled_word = is_single_letter[starts] & (stops - starts >= MIN_SPELLED_LETTERS)
    for run_start, run_stop in zip(
        starts[is_spelled_word].tolist(), stops[is_spelled_word].tolist()
    ):
        for start in range(run_start, run_stop, MAX_WORD_CHARACTERS):
            letter_ids = word_ids[start : min(run_stop, start + MAX_WORD_CHARACTERS)]
            vocabulary.append(
                "".join(vocabulary[letter_id] for letter_id in letter_ids.tolist())
            )
            letter_ids[:] = len(vocabulary) - 1
    return vocabulary
