"""Encode whole texts with a public tokenizer, one distinct word at a time.

Byte-pair tokenizers split a text at spaces before they look for merges. A text
whose spaces stand alone between other characters therefore has the ids of its
words, each with the space before it. Most words of a corpus repeat, so encoding
distinct words is several times cheaper than encoding texts. Other texts are
encoded as they are.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from talentgrid.llm.buffers import SLICE_BYTES, batch_slices, kept, ranges

CACHED_WORDS = 600_000  # bounds the memory of a task; a full cache starts anew
JOINED_WORDS = 100  # encoded as one text
_UNUSUAL_SPACE = r"[\s\pZ\x{85}\x{1c}-\x{1f}] | [\s\pZ\x{85}\x{1c}-\x{1f}]| $"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Ids of whole texts under the tokenizer file at ``path``, without special tokens."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.mark, self.mark_id = next(((t.content, i) for i, t in self.tokenizer.get_added_tokens_decoder().items()
                                        if t.special and not (t.normalized or t.lstrip or t.rstrip or t.single_word)),
                                       (None, None))
        # Tokens of a byte-level tokenizer spell every byte of a text with one character each.
        self.spelled = None
        if isinstance(self.tokenizer.pre_tokenizer, ByteLevel) and self.tokenizer.normalizer is None:
            self.spelled = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
            for token, i in self.tokenizer.get_vocab().items():
                self.spelled[i] = len(token)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.empty(1 << 16, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _joined(self, words: list[str], end: str) -> np.ndarray:
        """Ids of all words, each with ``end`` after it."""
        groups = [end.join(words[i:i + JOINED_WORDS]) + end for i in range(0, len(words), JOINED_WORDS)]
        return np.concatenate([np.array(e.ids, np.uint32) for e in
                               self.tokenizer.encode_batch_fast(groups, add_special_tokens=False)])

    def _encoded(self, words: list[str], spaced: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words end to end, and the number of ids of each.

        ``spaced`` words all begin with a space, so they are a text together. If its tokens spell all bytes,
        their lengths tell where each word ends.

        A tokenizer cuts texts at its special tokens before it does anything else. Words
        with such a mark after each therefore have the ids they have alone, and many
        together take half the time.
        """
        if spaced and self.spelled is not None:
            ids = self._joined(words, "")
            ends = np.cumsum(pc.binary_length(pa.array(words)).to_numpy(), dtype=np.int64)
            reached = np.cumsum(self.spelled[ids])
            last = np.searchsorted(reached, ends)
            if len(ids) and reached[-1] == ends[-1] and (reached[last] == ends).all():
                return ids, np.diff(last, prepend=-1)
        if self.mark is not None:
            ids = self._joined(words, self.mark)
            marks = ids == self.mark_id
            ends = np.flatnonzero(marks)
            if len(ends) == len(words):  # else a word itself holds the mark
                return ids[~marks], np.diff(ends, prepend=-1) - 1
        alone = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for ids in alone for i in ids], np.uint32), np.array([len(ids) for ids in alone])

    def _number(self, words: list[str], spaced: int) -> np.ndarray:
        """Places of distinct words in the cache, after adding those it lacks.

        The first ``spaced`` words begin with a space.
        """
        places = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        lacking = np.flatnonzero(places < 0)
        if len(self.known) + len(lacking) > CACHED_WORDS and self.known:
            self._forget()
            lacking = np.arange(len(words))
        new = [words[i] for i in lacking.tolist()]
        bare = int(np.searchsorted(lacking, spaced))
        ends = [self.ends]
        for i, stop in pairwise(sorted({*range(0, len(new), 10_000), bare, len(new)})):
            ids, lengths = self._encoded(new[i:stop], i < bare)
            start = ends[-1][-1]
            while start + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
            self.ids[start:start + len(ids)] = ids
            ends.append(start + np.cumsum(lengths))
        places[lacking] = np.arange(len(self.known), len(self.known) + len(new))
        self.known.update(zip(new, places[lacking].tolist()))
        self.ends = np.concatenate(ends)
        return places

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the offsets between them (null: empty)."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = pc.match_substring_regex(texts, _UNUSUAL_SPACE).to_numpy(False)
        pieces = pc.split_pattern(pc.if_else(pa.array(whole), "", texts), " ")
        firsts = pieces.offsets.to_numpy().astype(np.int64)
        words = pieces.flatten().dictionary_encode()
        spelled = words.dictionary.to_numpy(False).tolist()
        at = words.indices.to_numpy(False).astype(np.int64)
        firsts = firsts - firsts[0]
        # The first word of a text has no space before it.
        begins = firsts[:-1][np.diff(firsts) > 0]
        leading, back = np.unique(at[begins], return_inverse=True)
        places = self._number([" " + w for w in spelled] + [spelled[i] for i in leading], len(spelled))
        at = places[at]
        at[begins] = places[len(spelled):][back]
        ends = self.ends
        lengths = ends[at + 1] - ends[at]
        ids = self.ids[ranges(ends[at], lengths)]
        offsets = np.concatenate([[0], np.cumsum(lengths)])[firsts]
        if whole.any():
            parts = [ids[a:b] for a, b in zip(offsets, offsets[1:])]
            for row in np.flatnonzero(whole):
                parts[row] = np.array(self.tokenizer.encode(
                    texts[row].as_py(), add_special_tokens=False).ids, np.uint32)
            ids = np.concatenate(parts)
            offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        return ids, offsets


def _encoder(path: str) -> Encoder:
    """One encoder per Python worker, so tasks go on with the words of earlier ones."""
    return kept(("encoder", path), lambda: Encoder(path))


def encoded_slices(batches: Iterator[pa.RecordBatch], path: str, end_id: int
                   ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of batches with the ids of their texts, ``end_id`` after each text."""
    encoder = _encoder(path)
    for batch in batch_slices(batches, limit=2 * SLICE_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        ended = np.insert(ids, offsets[1:], end_id).astype(np.uint32)
        yield batch, ended, offsets + np.arange(len(offsets))
