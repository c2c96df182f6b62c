"""Tokenize full texts with a ``tokenizers`` file, caching token ids per word to avoid re-encoding repeated words."""

import json
import os
import re
from array import array
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfrank.llm.batches import binary_array, limit_batch_bytes, text_bytes

# Storage type for token ids in binary columns.
TOKEN_DTYPE = np.dtype("<u4")

CACHE_BYTES = 40 << 20
_CACHE_PART_BYTES = 1 << 20
_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.large_list(pa.uint32())})

# Tokenizer configs in which no token spans a word and the whitespace or punctuation that follows it.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_SPLITTERS = (
    [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}],
    [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
    ],
)
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
# U+180E was whitespace in older versions of Unicode.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001)))) + "\u180e"
# A delimiter that is tokenized separately after any joinable word, and the byte-level symbol for its last byte.
_SEPARATOR = " \x01"
_SEPARATOR_SPELLING = "\u0101"
_JOINABLE = re.compile(f"[ \n][^\x01]*[^\x01{_WHITE_SPACE}]")
_WORDS_PER_CALL = 500


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class SharedTokenizer:
    """Broadcasts a tokenizer definition to executors and caches its encoder for each Python worker's lifetime."""

    def __init__(self, spark: SparkSession, path: str):
        limit_batch_bytes(spark)
        definition = Path(path).read_text(encoding="utf-8")
        self.largest_id = max(Tokenizer.from_str(definition).get_vocab().values())
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(
        self, texts: pa.Array, eos_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets, appending ``eos_id`` to each text if provided."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        ids, offsets = state["encoder"].encode(texts)
        if eos_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, treating null as empty.

    If the tokenizer encodes words independently, texts are split into words and the ids of recently seen words are
    cached. Otherwise, each text is encoded in full.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = self._tokenizer.encode(_SEPARATOR, add_special_tokens=False)
        separator_in_vocab = any(
            _SEPARATOR_SPELLING in token for token in self._separator.tokens[-1:]
        )
        self.wordwise = separator_in_vocab and _treats_words_independently(
            json.loads(definition)
        )
        self._cache_parts: list[pa.RecordBatch] = []
        self._reused = np.zeros(0, bool)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets."""
        if not self.wordwise:
            return self._ask(texts.fill_null("").to_pylist())
        data, text_offsets = text_bytes(texts)
        word_offsets = _word_bounds(data, text_offsets)
        words = binary_array(data, word_offsets).dictionary_encode()
        encoded = self._ids_of(words.dictionary).take(words.indices)
        token_offsets = encoded.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return encoded.values.to_numpy(), token_offsets

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        """Return the token ids for each word, encoding and storing any cache misses."""
        while sum(part.nbytes for part in self._cache_parts) > CACHE_BYTES:
            self._evict()
        cache = pa.Table.from_batches(self._cache_parts, _CACHE_SCHEMA)
        word_indices = pc.index_in(cache["word"], distinct_words)
        hit_mask = word_indices.is_valid()
        hit_indices = word_indices.drop_null().to_numpy()
        take_indices = np.full(len(distinct_words), -1)
        take_indices[hit_indices] = np.arange(len(hit_indices))
        new_words = distinct_words.filter(take_indices < 0)
        take_indices[take_indices < 0] = len(hit_indices) + np.arange(len(new_words))
        new_ids = self._encode_words(new_words.cast(pa.string()))
        self._remember(pa.record_batch([new_words, new_ids], schema=_CACHE_SCHEMA))
        self._reused = np.pad(self._reused | hit_mask.to_numpy(), (0, len(new_words)))
        return pa.concat_arrays([*cache["ids"].filter(hit_mask).chunks, new_ids]).take(
            take_indices
        )

    def _remember(self, entries: pa.RecordBatch) -> None:
        """Append entries without copying the whole cache. Merge into the last part if small, to limit part count."""
        if self._cache_parts and self._cache_parts[-1].nbytes < _CACHE_PART_BYTES:
            entries = pa.concat_batches([self._cache_parts.pop(), entries])
        self._cache_parts.append(entries)

    def _evict(self) -> None:
        """Evict words with no cache hits since the last eviction, releasing memory one part at a time."""
        parts, reused, self._cache_parts = self._cache_parts, self._reused, []
        self._reused = np.zeros(reused.sum(), bool)
        while parts:
            keep_mask, reused = np.split(reused, [len(parts[0])])
            self._remember(parts.pop(0).filter(keep_mask))

    def _encode_words(self, texts: pa.Array) -> pa.Array:
        """Encode words in batches where possible, since per-call overhead exceeds the cost of encoding a word."""
        words = texts.to_numpy(zero_copy_only=False)
        joinable = np.fromiter(map(_JOINABLE.fullmatch, words), bool, len(words))
        joinable_words = list(compress(words, joinable))
        batches = (
            joinable_words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(joinable_words), _WORDS_PER_CALL)
        )
        ids, _ = self._ask([_SEPARATOR.join(batch) + _SEPARATOR for batch in batches])
        separator_len = len(self._separator)
        word_ends = np.flatnonzero(ids == self._separator.ids[-1]) + 1 - separator_len
        offsets = np.append(0, word_ends - separator_len * np.arange(len(word_ends)))
        batched = pa.LargeListArray.from_arrays(
            offsets, np.delete(ids, word_ends[:, None] + np.arange(separator_len))
        )
        ids, offsets = self._ask(list(compress(words, ~joinable)))
        encoded = pa.concat_arrays(
            [batched, pa.LargeListArray.from_arrays(offsets, ids)]
        )
        return encoded.take(
            np.where(
                joinable,
                np.cumsum(joinable),
                len(joinable_words) + np.cumsum(~joinable),
            )
            - 1
        )

    def _ask(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = array("I"), [0]
        for text in texts:
            ids.fromlist(
                self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids
            )
            offsets.append(len(ids))
        return np.asarray(ids, TOKEN_DTYPE), np.array(offsets, np.int64)


def _word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries.

    Split at text boundaries, at a space or newline after non-whitespace, and at ``.`` or ``,`` after a Latin-1 letter.
    """
    is_space = (data == ord(" ")) | (data == ord("\n"))
    positions = np.flatnonzero(is_space | (data == ord(".")) | (data == ord(",")))
    suffixes = data.take(positions - 2, mode="clip").astype(np.intp) << 8 | data.take(
        positions - 1, mode="clip"
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = np.where(
        is_space[positions],
        ~_build_suffix_lookup(_WHITE_SPACE).take(suffixes),
        _build_suffix_lookup(_LETTERS).take(suffixes),
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _build_suffix_lookup(characters: str) -> np.ndarray:
    """Build a lookup table, indexed by two-byte suffix, of whether UTF-8 text may end in one of ``characters``."""
    table = np.zeros((256, 256), bool)
    for *leading, last in map(str.encode, characters):
        table[leading[-1] if leading else ..., last] = True
    return table.ravel()


def _treats_words_independently(config: dict) -> bool:
    def get_steps(component: dict | None, sequence_key: str) -> list[dict]:
        steps = component.get(sequence_key, [component]) if component else []
        return [
            {key: value for key, value in step.items() if key != "trim_offsets"}
            for step in steps
        ]

    def is_split_safe(token: dict) -> bool:
        context_dependent = token["lstrip"] or token["rstrip"] or token["single_word"]
        return not context_dependent and not any(
            char.isspace() or char in ".,\x01" for char in token["content"]
        )

    return (
        get_steps(config["pre_tokenizer"], "pretokenizers") in _WORDWISE_SPLITTERS
        and all(
            step in _WORDWISE_NORMALIZERS
            for step in get_steps(config["normalizer"], "normalizers")
        )
        and all(map(is_split_safe, config["added_tokens"]))
        and not config["model"].get("dropout")
    )
