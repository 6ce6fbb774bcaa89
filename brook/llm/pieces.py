"""Token ids of whole texts by way of their distinct space-separated pieces.

Byte-pair encoding never joins characters across the start of a word, so a text
may be cut in front of such spaces and every distinct piece encoded once.  The
ids are those that the tokenizers library gives for the uncut text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Pieces whose ids a task keeps at most (about 200 bytes each), and the bytes of texts that it encodes together.
KEPT_PIECES, TEXT_BYTES = 1_200_000, 16 << 20

# A space in front of white space, or at the end, belongs to the run around it.
_RUN = (r" (?:[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]|$)")
_WORD_SPACE = re.compile(r" (?=\S)")


def read_tokenizer(path: str) -> str:
    """The content of a tokenizer file, to be sent to the executors."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def load_tokenizer(content: str) -> Tokenizer:
    # a task has one core, and every thread of the library would hold memory of its own
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def text_groups(texts: pa.Array) -> list[tuple[int, int]]:
    """Texts in groups ``(first, last + 1)`` of 16 MB, or of one longer text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    firsts = np.flatnonzero(np.diff(ends // TEXT_BYTES, prepend=-1))
    return list(zip(firsts.tolist(), [*firsts[1:].tolist(), len(texts)]))


class PieceSplitter:
    """Cuts texts into pieces that the tokenizer encodes independently."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        #: Whether the space in front of a word is part of its tokens.
        self.spaced = ids("a b") != ids("a") + ids("b")
        self._lower = ids("A") == ids("a")
        special = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = "|".join(special) if special else "$^"

    def whole(self, texts: pa.Array) -> pa.Array:
        """Mask of the texts that must not be cut: a special token's string ends
        the run of spaces in front of it."""
        if not self.spaced:
            return pa.array(np.zeros(len(texts), bool))
        return pc.match_substring_regex(texts, self.special)

    def split(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """``(offsets, pieces)``: the pieces of text i are
        ``pieces[offsets[i]:offsets[i + 1]]``, without the space between them."""
        if self._lower and not pc.any(pc.match_substring_regex(texts, rf"(?i){self.special}|[\x{{300}}-\x{{36f}}]")).as_py():
            texts = pc.ascii_lower(texts)
        if not self.spaced:
            # "word." as two pieces, but not after a capital dotted I: its dot becomes a mark that belongs to the full stop
            texts = pc.replace_substring_regex(texts, r"([^\PL\x{130}]|\pN)([.,!?;:])( |$)", r"\1 \2\3")
        if self.spaced and pc.any(pc.match_substring_regex(texts, _RUN)).as_py():
            lists = pa.array([_WORD_SPACE.split(t) for t in texts.to_pylist()], pa.list_(pa.string()))
        else:
            lists = pc.split_pattern(texts, " ")
        return lists.offsets.to_numpy(), lists.values


class Kept(dict):
    """Values found lately, ``most`` at the very most; those not asked for again go first."""

    def __init__(self, most: int = KEPT_PIECES) -> None:
        super().__init__()
        self._half, self._older = most // 2, {}

    def __missing__(self, key):
        self[key] = value = self._older[key]
        return value

    def new(self, keys: list[str]) -> list[str]:
        """Which of the distinct ``keys`` have no value, after making room for all of them."""
        if len(self) + len(keys) > self._half:
            self._older = dict(self)
            self.clear()
        return [key for key in keys if key not in self and key not in self._older]

    def forget(self) -> None:
        self.clear()
        self._older = {}


class TextEncoder:
    """Token ids of Arrow arrays of texts; ``known`` gives ids found before, by
    piece, as the bytes of 32-bit integers; ``most`` bounds those that are kept beside it."""

    def __init__(self, content: str, known: dict[str, bytes] | None = None, most: int = KEPT_PIECES) -> None:
        self.tokenizer = load_tokenizer(content)
        self.splitter = PieceSplitter(self.tokenizer)
        self._given, self.kept = known or {}, Kept(most)

    def ids_of(self, pieces: list[str]) -> list[bytes]:
        """Ids of each of some distinct pieces; those not known yet are encoded."""
        given, kept = self._given, self.kept
        new = kept.new([p for p in pieces if p not in given])
        for at in range(0, len(new), 20_000):
            some = new[at:at + 20_000]
            for piece, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                kept[piece] = np.array(found.ids, np.int32).tobytes()
        return [given[p] if p in given else kept[p] for p in pieces]

    def _lists(self, ids: list[bytes]) -> pa.Array:
        ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    def _encode_cut(self, texts: pa.Array) -> pa.Array:
        offsets, pieces = self.splitter.split(texts)
        coded = pieces.dictionary_encode()
        codes, words = coded.indices.to_numpy().copy(), coded.dictionary.to_pylist()
        if self.splitter.spaced:
            # the first piece of a text has no space in front of it
            first, where = np.unique(codes[offsets[:-1]], return_inverse=True)
            codes[offsets[:-1]] = len(words) + where
            words = [" " + w for w in words] + [words[i] for i in first]
        by_piece = self._lists(self.ids_of(words)).take(pa.array(codes))
        return pa.ListArray.from_arrays(pa.array(by_piece.offsets.to_numpy()[offsets]), by_piece.values)

    def encode(self, texts: pa.Array) -> pa.Array:
        """A list of ids for every text; null texts count as empty."""
        texts = texts.cast(pa.string()).fill_null("")
        if not len(texts):
            return pa.array([], pa.list_(pa.int32()))
        groups = text_groups(texts)
        if len(groups) > 1:
            return pa.concat_arrays([self.encode(texts.slice(first, last - first)) for first, last in groups])
        whole = self.splitter.whole(texts)
        if not pc.any(whole).as_py():
            return self._encode_cut(texts)
        at = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        rest = np.flatnonzero(~whole.to_numpy(zero_copy_only=False))
        parts = [self._lists([np.array(e.ids, np.int32).tobytes() for e in
                              self.tokenizer.encode_batch_fast(texts.take(pa.array(at)).to_pylist(), add_special_tokens=False)])]
        if len(rest):
            parts.append(self._encode_cut(texts.take(pa.array(rest))))
        return pa.concat_arrays(parts).take(pa.array(np.argsort(np.concatenate([at, rest]))))


@lru_cache(maxsize=2)
def _worker_encoder(content: str) -> TextEncoder:
    return TextEncoder(content)


@contextmanager
def task_encoder(content: str) -> Iterator[TextEncoder]:
    """An encoder for one task.  The worker keeps the tokenizer for the next one, but not what this one found."""
    encoder = _worker_encoder(content)
    try:
        yield encoder
    finally:
        encoder.kept.forget()
        pa.default_memory_pool().release_unused()
