"""Token ids of whole texts, with the ids of repeated words looked up instead of computed again."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from verdant.llm.tables import text_or_empty

# Characters of text whose words are held at a time, and characters of words remembered per worker.
SLICE_CHARS = 4_000_000
REMEMBERED_CHARS = 8_000_000

# White space next to other white space, or at either end of a text, is part of a run, not the start of a word.
_WHITE = "".join(x for x in map(chr, range(0x3001)) if x.isspace())
_LOOSE_SPACE = rf"\A[{_WHITE}]|[{_WHITE}]\z|[ \n][{_WHITE}]|[{_WHITE}][ \n]"
_WORD_SPACE = re.compile(r"(?<=\S) (?=\S)")

# Byte-level vocabularies write each byte as a printable character: its own if it has one, else one from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_HIDDEN = {byte: 256 + i for i, byte in enumerate(x for x in range(256) if x not in _PRINTABLE)}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """The definition in a tokenizer file, as text that tasks can take with them."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _words(texts: list[str]) -> pa.ListArray:
    """Each text cut at its word spaces and before its line breaks; the spaces are left out."""
    column = pa.array(texts, pa.large_string())
    is_loose = pc.match_substring_regex(column, _LOOSE_SPACE)
    plain = pc.split_pattern(pc.replace_substring(column.filter(pc.invert(is_loose)), "\n", " \n"), " ")
    loose = [_WORD_SPACE.split(x) for x in column.filter(is_loose).to_pylist()]
    if not loose:
        return plain
    place = np.argsort(np.argsort(is_loose.to_numpy(zero_copy_only=False), kind="stable"))
    return pa.concat_arrays([plain, pa.array(loose, plain.type)]).take(pa.array(place))


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer.

    Such a tokenizer starts a new word at every single space or line break
    between two characters that are not white space, and merges never cross
    words.  So the ids of a text are the ids of its words in a row, and each
    distinct word needs the tokenizer once.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self._merge = self._tokenizer.model.tokenize
        self._marks = {mark: self._ids([mark])[0] for mark in ".,"}
        self._line_break = self._ids(["\n"])[0]
        self._known: dict[str, bytes] = {}
        self._chars = 0

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Ids of each text, as unsigned 32-bit integers."""
        held: list[str] = []
        size = 0
        for text in texts:
            held.append(text)
            size += len(text)
            if size >= SLICE_CHARS:
                yield from self._encode(held)
                held, size = [], 0
        if held:
            yield from self._encode(held)

    def _encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        words = _words(texts)
        heads = self._ids(pc.list_element(words, 0).to_pylist())
        later = pc.list_slice(words, 1)
        coded = later.flatten().dictionary_encode()
        if self._chars > REMEMBERED_CHARS:
            self._known, self._chars = {}, 0
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # several times faster than to_pylist
        found = list(map(self._known.get, distinct))
        self._learn([word for word, ids in zip(distinct, found) if ids is None])
        ids_of = [ids or self._known[word] for word, ids in zip(distinct, found)]

        # Look up the ids of all words at once: word after word, a run of ids each.
        ids = np.frombuffer(b"".join(ids_of), dtype="<u4")
        size = np.fromiter(map(len, ids_of), np.int64, len(ids_of)) // 4
        word = coded.indices.to_numpy()
        n = size[word]
        ends = np.r_[0, np.cumsum(n)]
        ids = ids[np.repeat((np.cumsum(size) - size)[word] - ends[:-1], n) + np.arange(ends[-1])]
        cuts = ends[np.r_[0, np.cumsum(pc.list_value_length(later).to_numpy())]]
        for head, start, end in zip(heads, cuts[:-1], cuts[1:]):
            yield np.r_[np.frombuffer(head, dtype="<u4"), ids[start:end]]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of words, each with the space before it; a line break stands for itself."""
        known, others = self._known, []
        for word in words:
            # A full stop or comma after a letter is a word of its own, and so is a line break before one.
            mark = self._marks.get(word[-1]) if word[-2:-1].isalpha() else None
            stem = word[:-1] if mark else word
            ids = known.get(stem)
            if ids is None:
                starts_line = stem[0] == "\n"
                letters = stem[1:] if starts_line else stem
                if not letters.isalpha():
                    others.append(word)
                    continue
                if not letters.isascii():
                    letters = letters.encode().decode("latin-1").translate(_HIDDEN)
                ids = array("I", [x.id for x in self._merge(letters if starts_line else "\u0120" + letters)]).tobytes()
                known[stem] = ids = self._line_break + ids if starts_line else ids
            if mark:
                known[word] = ids + mark
        known.update(zip(others, self._ids([x if x[0] == "\n" else f" {x}" for x in others])))
        self._chars += sum(map(len, words))


@lru_cache(maxsize=1)
def _encoder(definition: str) -> TextEncoder:
    """One encoder for all tasks of a worker, so that words stay known."""
    return TextEncoder(definition)


def token_ids(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """One row per document: ``doc_id``, ``ids`` (little-endian unsigned 32-bit ids, end id last).

    ``tokenizer`` is a tokenizer's definition (see ``read_tokenizer``).  A null
    text counts as empty and gives the end id alone.  Repeated rows give
    repeated results; other columns are not read.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for batch in batches:
            texts = (x.as_py() for x in batch.column("text"))
            ids = pa.array([x.tobytes() + end for x in encoder.encode(texts)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_or_empty()).mapInArrow(encode, f"doc_id {kind}, ids binary")
