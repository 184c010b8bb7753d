"""Encode text as token ids using a `tokenizers` vocabulary file."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from closebook.llm.arrays import ByteSpans, TextBuffer, counts_to_offsets

DEFAULT_VOCABULARY = "word_bpe_49k.json"
ID_TYPE = np.dtype("<u4")
# Bytes of text per batch. Larger than for other kernels, since every call looks up all its words.
ENCODED_BYTES = 2 << 20

_CACHE_BYTES = 40 << 20
_WORDS_PER_CALL = 200
# Latin-1 letters, which normalization only lowercases, and punctuation that may end a word.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(128), *range(192, 256)])))
_TRAILING_PUNCTUATION = '!"#$%&()*+,-./:;?'
_PROBE_TEXT = "It's  a\tTEST, naïve Œuvre (no. 12)!\n\nÉté… 東京 é don't x<y"


def vocabulary_path(name: str = DEFAULT_VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to `word_bpe_49k.json` in `$TOKENIZER_DIR`."""
    return Path(path or vocabulary_path()).read_text("utf-8")


def broadcast_encoder(
    spark: SparkSession, vocabulary: str, **options: bool
) -> Callable[[], Encoder]:
    """Broadcast the vocabulary and return a function that lazily creates a worker's `Encoder`.

    The encoder is stored in the broadcast value, so later tasks on the worker reuse its word cache.
    """
    broadcast_state = spark.sparkContext.broadcast({"vocabulary": vocabulary})

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["vocabulary"], **options
            )
        return broadcast_state.value["encoder"]

    return get_encoder


class Encoder:
    """Encodes text to the same ids as the underlying tokenizer, without adding special tokens.

    A tokenizer that ignores case and whitespace and marks word ends encodes words independently.
    In that case, each distinct word is encoded once and cached, which is several times faster.
    With `specials_as_text`, special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, vocabulary: str, specials_as_text: bool = False) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        self._bare_model = Tokenizer(self._tokenizer.model)
        self._known = _WordTable()
        self._ends_word = self._word_end_table()
        self.by_words = bool(self._ends_word.any()) and self._words_are_independent()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        encoded = self._encode_by_words(texts) if self.by_words else self._encode(texts)
        # Otherwise Arrow retains the memory of temporary arrays for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        return encoded

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids_per_text = [
            np.array(encode([text])[0].ids, ID_TYPE) for text in _to_string_list(texts)
        ]
        return np.concatenate([np.empty(0, ID_TYPE), *ids_per_text]), np.fromiter(
            map(len, ids_per_text), np.int64
        )

    def _encode_by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode word by word, reusing ids across case and trailing punctuation variants."""
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        parts = pa.concat_arrays(
            _split_trailing_punctuation(words.dictionary)
        ).dictionary_encode()
        ids = self._look_up(parts.dictionary).take(parts.indices)
        n_distinct = len(words.dictionary)
        encoded_words = pc.binary_join_element_wise(
            ids[:n_distinct], ids[n_distinct:], b""
        ).take(words.indices)

        _, offsets, data = encoded_words.buffers()
        bounds = (
            np.frombuffer(offsets, np.int32)[word_lists.offsets.to_numpy()]
            // ID_TYPE.itemsize
        )
        return np.frombuffer(data or b"", ID_TYPE, bounds[-1]), np.diff(bounds).astype(
            np.int64
        )

    def _look_up(self, parts: pa.Array) -> pa.Array:
        """Return token ids as bytes for distinct whitespace-free strings, encoding cache misses."""
        if self._known.nbytes > _CACHE_BYTES:
            self._known = _WordTable()
        ids = self._known.get(parts)
        misses = parts.filter(ids.is_null())
        is_stem = pc.and_(
            pc.equal(pc.utf8_ltrim(misses, _LETTERS), ""), pc.utf8_is_lower(misses)
        )
        is_ascii = pc.string_is_ascii(misses)
        new_ids = pa.nulls(len(misses), pa.binary())
        for mask, encode in (
            # Lowercase ASCII stems need no preprocessing, so pass them directly to the model.
            (pc.and_(is_stem, is_ascii), partial(self._encode_stems, self._bare_model)),
            (
                pc.and_not(is_stem, is_ascii),
                partial(self._encode_stems, self._tokenizer),
            ),
            (pc.invert(is_stem), self._encode),
        ):
            encoded = to_binary_array(*encode(misses.filter(mask)))
            new_ids = pc.replace_with_mask(new_ids, mask, encoded)
        self._known.add(misses, new_ids)
        return pc.replace_with_mask(ids, ids.is_null(), new_ids)

    def _encode_stems(
        self, tokenizer: Tokenizer, stems: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode stems in batches. Each is one word, so end-of-word tokens delimit the output."""
        starts = range(0, len(stems), _WORDS_PER_CALL)
        batches = (
            [_to_string_list(stems[start : start + _WORDS_PER_CALL])]
            for start in starts
        )
        encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
        ids_per_batch = (
            encode(batch, is_pretokenized=True)[0].ids for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(ids_per_batch), ID_TYPE)
        return ids, np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)

    def _word_end_table(self) -> np.ndarray:
        vocab = self._tokenizer.get_vocab()
        table = np.zeros(max(vocab.values()) + 1, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            table[
                [
                    token_id
                    for token, token_id in vocab.items()
                    if token.endswith(suffix)
                ]
            ] = True
        return table

    def _words_are_independent(self) -> bool:
        probe = pa.array([_PROBE_TEXT])
        return np.array_equal(self._encode_by_words(probe)[0], self._encode(probe)[0])


class _WordTable:
    """Cache of token ids by word, stored in flat arrays that use a quarter of a dict's memory."""

    def __init__(self) -> None:
        self._words = pa.array([""])
        self._ids = pa.array([b""])
        self._sorted_hashes = _hash_words(self._words)
        self._rows = np.zeros(1, np.int32)

    @property
    def nbytes(self) -> int:
        return sum(array.nbytes for array in vars(self).values())

    def get(self, words: pa.Array) -> pa.Array:
        """Return each word's ids, or null on a miss. Compares words to rule out hash collisions."""
        rows = self._rows.take(
            np.searchsorted(self._sorted_hashes, _hash_words(words)), mode="clip"
        )
        return pc.if_else(
            pc.equal(self._words.take(rows), words), self._ids.take(rows), None
        )

    def add(self, words: pa.Array, ids: pa.Array) -> None:
        hashes = _hash_words(words)
        order = np.argsort(hashes)
        insert_positions = np.searchsorted(self._sorted_hashes, hashes[order])
        self._sorted_hashes = np.insert(
            self._sorted_hashes, insert_positions, hashes[order]
        )
        self._rows = np.insert(self._rows, insert_positions, len(self._words) + order)
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays([self._ids, ids])


def to_binary_array(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Wrap `ids` in a zero-copy binary array whose element i holds the next `counts[i]` ids."""
    offsets = (counts_to_offsets(counts) * ID_TYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def _hash_words(words: pa.Array) -> np.ndarray:
    texts = TextBuffer(words)
    return ByteSpans(texts, texts.bounds[:-1], texts.bounds[1:]).hashes()


def _split_trailing_punctuation(words: pa.Array) -> list[pa.Array]:
    """Split alphabetic words into a lowercase stem and trailing punctuation; leave others as is."""
    stems = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    suffixes = pc.utf8_ltrim(words, _LETTERS)
    can_split = pc.equal(pc.binary_join_element_wise(stems, suffixes, ""), words)
    return [
        pc.if_else(can_split, pc.utf8_lower(stems), words),
        pc.if_else(can_split, suffixes, ""),
    ]


def _to_string_list(array: pa.Array) -> list[str]:
    return array.to_numpy(zero_copy_only=False).tolist()
