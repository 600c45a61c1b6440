"""Whole-text tokenisation with a ``tokenizers`` file, at the price of its distinct words.

The tokenizers supported here drop white space and never merge across it, so a text's ids are the
ids of its words in order.  Each batch of texts is split at spaces and newlines, every distinct
word is encoded once by the library, and the texts' ids are joined from those.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

KEPT_BYTES = 40 << 20  # what a worker keeps of words between tasks
SLICE = 4 << 20  # bytes of text encoded at once, or one longer text


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_file(path)


def vocabulary_size(path: str) -> int:
    return load_tokenizer(path).get_vocab_size(with_added_tokens=True)


def _pieces_of(word: str) -> int:
    """How many pieces the tokenizer cuts a plain word into before encoding: its letters, and the
    punctuation after them.  0 if the word is of another kind."""
    core = word.rstrip(".,;:!?")
    plain = core and max(core) < "\u0250" and core.lower().isalpha()
    return (1 + (core != word)) if plain else 0


class WordIds:
    """Token ids of distinct words, kept for later batches and tasks while they fit ``KEPT_BYTES``.

    Words are known by their 64-bit hash, sorted; their ids lie one after another in one array.  That
    takes a fifth of the memory of a dictionary of strings."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        ends = [i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]
        self.is_end = np.zeros(self.tokenizer.get_vocab_size(with_added_tokens=True), bool)
        self.is_end[ends] = True
        self.hashes, self.sizes, self.starts = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str], pieces: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words in a row, and how many each has.

        Plain words are encoded as running text, which costs less than one by one, and their ids are
        counted up to each word's last piece."""
        if all(pieces):
            ids = np.fromiter(chain.from_iterable(self._encode([" ".join(words)])), np.uint32)
            ends = np.flatnonzero(self.is_end[ids]) + 1
            if len(ends) == sum(pieces):
                return ids, np.diff(ends[np.cumsum(pieces) - 1], prepend=0)
        coded = self._encode(words)
        return np.fromiter(chain.from_iterable(coded), np.uint32), np.fromiter(map(len, coded), np.int64, len(words))

    def of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(ids, starts, sizes)``: the ids of word i are ``ids[starts[i]:starts[i] + sizes[i]]``."""
        hashes = np.fromiter(map(hash, words), np.int64, len(words))
        at = np.searchsorted(self.hashes, hashes)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == hashes[known]
        new = np.flatnonzero(~known)
        pieces = np.fromiter((_pieces_of(words[i]) for i in new), np.int64, len(new))
        order = np.argsort(pieces == 0, kind="stable")  # plain words first
        new, pieces = new[order], pieces[order]
        plain, parts = int((pieces > 0).sum()), []
        for low, high, step in ((0, plain, 512), (plain, len(new), 4096)):
            for k in range(low, high, step):
                end = min(k + step, high)
                parts.append(self._encode_words([words[i] for i in new[k:end]], pieces[k:end].tolist()))
        ids = np.concatenate([self.ids, *(p[0] for p in parts)])
        sizes, starts = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        sizes[known], starts[known] = self.sizes[at[known]], self.starts[at[known]]
        if parts:
            sizes[new] = np.concatenate([p[1] for p in parts])
            starts[new] = len(self.ids) + np.cumsum(sizes[new]) - sizes[new]
            if 4 * len(ids) + 24 * (len(self.hashes) + len(new)) <= KEPT_BYTES:
                new = new[np.argsort(hashes[new])]
                place = np.searchsorted(self.hashes, hashes[new])
                self.hashes, self.sizes, self.starts = (np.insert(kept, place, found[new]) for kept, found in (
                    (self.hashes, hashes), (self.sizes, sizes), (self.starts, starts)))
                self.ids = ids
        return ids, starts, sizes


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in slices of about ``SLICE`` bytes, at least one text each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        end = max(int(np.searchsorted(ends, (ends[at - 1] if at else 0) + SLICE)), at + 1)
        yield texts.slice(at, end - at)
        at = end


def encode_texts(texts: pa.Array, path: str, end_id: int | None = None) -> Iterator[np.ndarray]:
    """The ids (uint32) of each text in turn, with ``end_id`` appended; null counts as empty."""
    end = np.array([] if end_id is None else [end_id], np.uint32)
    for part in _slices(texts):
        spaced = pc.replace_substring(pc.fill_null(part, ""), pattern="\n", replacement=" ")
        words = pc.split_pattern(spaced, pattern=" ")
        coded = words.flatten().dictionary_encode()
        ids, starts, sizes = word_ids(path).of(coded.dictionary.to_pylist())
        codes = coded.indices.to_numpy()
        lengths = sizes[codes]
        after = np.concatenate([[0], np.cumsum(lengths)])
        # Each word's ids are copied from its start on: steps of one, with a jump before each word.
        run = ids[np.arange(after[-1]) + np.repeat(starts[codes] - after[:-1], lengths)]
        bounds = after[words.offsets.to_numpy() - words.offsets[0].as_py()]
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield np.concatenate([run[a:b], end])
