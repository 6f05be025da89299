"""Fast encoding of whole texts with a tokenizer, blank by blank.

Tokenizers split a text before they merge, and a split always falls before a blank or line end
that another kind of character follows. Text between such places is therefore encoded on its own,
once, and looked up from then on. A chunk that is a word with punctuation after it is put together
from these two, which are shared by many chunks. What a Python worker keeps is bounded by its size.

Ids are held as bytes: little-endian unsigned 32-bit numbers, one after the other.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, filterfalse, islice

import numpy as np

#: What a worker keeps, in characters of chunks; an entry counts as ``ENTRY`` more.
CACHED = 70_000_000
ENTRY = 64
#: Texts whose new chunks are learnt together.
TOGETHER = 250
_BEFORE_WORD = re.compile(r" (?=\S)")
#: Finds chunks that are not one word after a blank or line end: white space is next to it.
_LONE_SPACE = re.compile(r"\n?(?:\s|$)").match
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: A word of Latin-1 letters and the ASCII digits and punctuation after it.
_WORD_AND_REST = re.compile(rf"([{_LETTERS}]+)([!-@\[-`{{-~]+)").fullmatch
_WORD = re.compile(rf" ?[{_LETTERS}]+").fullmatch


def to_bytes(ids) -> bytes:
    return np.asarray(ids, dtype="<u4").tobytes()


class ChunkEncoder:
    """Encodes texts with ``encode_all`` (a list of chunks to the ids of each).

    ``blanks`` tells whether blanks belong to the tokens, as in byte-level vocabularies, or are
    dropped, as in those with word ends.
    """

    def __init__(self, encode_all: Callable[[list[str]], list[bytes]], blanks: bool = True):
        self.encode_all, self.blanks = encode_all, blanks
        self._forget()

    def _forget(self) -> None:
        #: The ids of chunks after a blank, of what follows a word, and of what starts a text.
        self.known: dict[str, bytes] = {}
        self.rests: dict[str, bytes] = {}
        self.starts: dict[str, bytes] = {}
        self.held = 0

    def _add(self, to: dict[str, bytes], chunks: set[str], before: str = "") -> None:
        new = [c for c in chunks if c not in to]
        to.update(zip(new, self.encode_all([before + c if c[:1] != "\n" else c for c in new])))
        self.held += sum(map(len, new)) + ENTRY * len(new)

    def _learn(self, starts: set[str], chunks: set[str]) -> None:
        if self.held > CACHED:
            self._forget()
        blank = " " if self.blanks else ""
        split = {c: m.groups() for c in chunks if c not in self.known and (m := _WORD_AND_REST(c))}
        self._add(self.starts, starts)
        self._add(self.known, (chunks - split.keys()).union(word for word, _ in split.values()), blank)
        self._add(self.rests, {rest for _, rest in split.values()})
        self.known.update((c, self.known[word] + self.rests[rest]) for c, (word, rest) in split.items())
        self.held += sum(map(len, split)) + ENTRY * len(split)

    def _split(self, text: str) -> tuple[str, list[str]]:
        """The start of a text and the chunks after its blanks."""
        if not self.blanks:
            return "", text.replace("\n", " ").split(" ")
        start, *chunks = text.replace("\n", " \n").split(" ")
        if any(map(_LONE_SPACE, filterfalse(self.known.__contains__, chunks))):
            start, *chunks = _BEFORE_WORD.split(text)
        return start, chunks

    def encode_many(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of whole texts, in their order; none for a null or empty one."""
        texts = iter(texts)
        while some := list(islice(texts, TOGETHER)):
            split = [self._split(t) if t else ("", []) for t in some]
            self._learn({start for start, _ in split if start}, set(chain.from_iterable(c for _, c in split)))
            for start, chunks in split:
                ids = b"".join(map(self.known.__getitem__, chunks))
                yield self.starts[start] + ids if start else ids

    def encode(self, text: str | None) -> bytes:
        """The ids of one whole text."""
        return next(self.encode_many([text]))


_LOADED: dict[int, ChunkEncoder] = {}


def library_encoder(vocabulary: str, blanks: bool) -> ChunkEncoder:
    """An encoder over the tokenizers library; one per vocabulary and Python worker.

    ``vocabulary`` is the content of the JSON file of a tokenizer that works on bytes. Special tokens written in a text
    are ordinary text, and none are added.
    """
    key = hash((vocabulary, blanks))
    if key not in _LOADED:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        tokenizer = Tokenizer.from_str(vocabulary)
        tokenizer.encode_special_tokens = True

        merge = tokenizer.model.tokenize
        id_bytes = [to_bytes([i]) for i in range(tokenizer.get_vocab_size())]
        alphabet = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        blank, letters = alphabet(" ")[0][0], {i: alphabet(chr(i))[0][0] for i in range(0xC0, 0x100)}
        lower = tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str("A") == "a"

        def encode_word(word: str) -> bytes:
            """A word of Latin-1 letters needs no splitting, only the characters that stand for its bytes."""
            word = word.lower() if lower else word
            word = word if word.isascii() else word.translate(letters)
            return b"".join([id_bytes[t.id] for t in merge(word.replace(" ", blank))])

        def encode_all(chunks: list[str]) -> list[bytes]:
            others = [c for c in chunks if not _WORD(c)]
            found = tokenizer.encode(others, is_pretokenized=True, add_special_tokens=False)
            ids = to_bytes(found.ids)
            ends = (4 * np.searchsorted(found.word_ids, np.arange(len(others) + 1))).tolist()
            known = {c: ids[a:b] for c, a, b in zip(others, ends, ends[1:])}
            return [known[c] if c in known else encode_word(c) for c in chunks]

        _LOADED[key] = ChunkEncoder(encode_all, blanks)
    return _LOADED[key]
