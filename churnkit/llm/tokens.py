"""Token ids of texts by a vocabulary file of the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
ID_TYPE = "<u4"
MARKS = ",.;:!?#*$%&|<>"  # never part of a letter's token
SPACE = "\u0120"  # how byte-level vocabularies write a space
LETTERS = "[^\\PL\u0130]+"  # all but the one that becomes a letter and a mark in lower case
CUT = "\x1f"
WORDS = 100


def vocabulary(file: str, folder: str | None = None) -> str:
    """The content of a vocabulary file; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as f:
        return f.read()


def _byte_alphabet() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if it prints, else from code 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [code for code in range(256) if code not in plain]
    return {code: chr(code) for code in plain} | {code: chr(256 + k) for k, code in enumerate(others)}


def _values(data: bytes | pa.Buffer, places: np.ndarray) -> pa.Array:
    """Binary values that lie end to end in ``data``, the k-th from ``places[k]`` to ``places[k + 1]``."""
    return pa.Array.from_buffers(pa.large_binary(), len(places) - 1, [None, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(data)])


def _joined(lists: pa.Array, values: pa.Array) -> pa.Array:
    """For each list of ``lists``, its binary ``values`` in one; ``values`` holds those of all lists in order."""
    _, ends, data = values.buffers()
    return _values(data or b"", np.frombuffer(ends, np.int64)[lists.offsets.to_numpy()])


class PieceEncoder:
    """Ids of whole texts, from pieces that are each encoded once for many texts.

    A piece is a word with the white space before it.  This holds for byte-level vocabularies
    whose tokens never reach from a word into the white space that follows it, and that keep
    a run of letters in one part, apart from punctuation.  Runs of letters with a space before them
    go straight to the library's model, many at a time: of the tokens of each, one alone opens or ends
    a word.  All else goes through the whole tokenizer.  ``held`` bounds the words that are remembered.
    """

    def __init__(self, content: str, held: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.held = held
        self.known, self.known_ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())
        self.alphabet = _byte_alphabet()
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        tokens, suffix = self.tokenizer.get_vocab(), getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.bounds = np.zeros(max(tokens.values()) + 1, dtype=bool)  # ids of tokens that end a word, or else open one
        self.bounds[[k for token, k in tokens.items() if (token.endswith(suffix) if suffix else token.startswith(SPACE))]] = True
        self.ends_words = bool(suffix)
        space = r"[^\S\x1c-\x1f]"  # as the library sees it
        self.cut = re.compile(rf"{space}*[\S\x1c-\x1f]+|{space}+").findall

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(found.ids, dtype=ID_TYPE).tobytes() for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _whole(self, text: str) -> bytes:
        return self._ids([text])[0]

    def _letters(self, words: list[str]) -> tuple[bytes, np.ndarray]:
        """Ids of runs of letters, each with a space before it, and the places where those of each word stop."""
        normal = "".join(words)
        if self.tokenizer.normalizer is not None:
            normal = self.tokenizer.normalizer.normalize_str(normal)
        letters, tokenize = normal.encode().decode("latin-1").translate(self.alphabet), self.tokenizer.model.tokenize
        tokens = [tokenize(word) for word in letters.split(SPACE)[1:]] if self.ends_words else [tokenize(letters)]
        ids = np.array([token.id for own in tokens for token in own], dtype=ID_TYPE)
        bounds = np.flatnonzero(self.bounds[ids])
        return ids.tobytes(), bounds + 1 if self.ends_words else np.append(bounds[1:], len(ids))

    def _words(self, words: pa.Array) -> pa.Array:
        """Ids of runs of letters, each with a space before it; words that were met before are remembered."""
        new = words.filter(pc.is_null(pc.index_in(words, self.known)))
        if len(self.known) + len(new) > self.held:
            self.known, self.known_ids, new = self.known[:0], self.known_ids[:0], words
        ids, places, size = [], [np.zeros(1, np.int64)], 0
        for at in range(0, len(new), WORDS):
            found, stops = self._letters(new[at : at + WORDS].to_numpy(zero_copy_only=False).tolist())
            ids.append(found)
            places.append(size + 4 * stops)
            size += len(found)
        self.known = pa.concat_arrays([self.known, new])
        self.known_ids = pa.concat_arrays([self.known_ids, _values(b"".join(ids), np.concatenate(places))])
        return self.known_ids.take(pc.index_in(words, self.known))

    def _pieces(self, pieces: pa.Array) -> pa.Array:
        """Ids of different pieces; marks after a word are a part of their own."""
        cut = pc.split_pattern(pc.replace_substring_regex(pieces, f"^( {LETTERS})([{MARKS}]+)$", rf"\1{CUT}\2"), CUT)
        parts = cut.flatten().dictionary_encode()
        letters = pc.match_substring_regex(parts.dictionary, f"^ {LETTERS}$")
        others = parts.dictionary.filter(pc.invert(letters)).to_numpy(zero_copy_only=False).tolist()
        ids = pa.concat_arrays([self._words(parts.dictionary.filter(letters)), pa.array(self._ids(others), pa.large_binary())])
        place = np.argsort(np.argsort(~letters.to_numpy(zero_copy_only=False), kind="stable"))
        return _joined(cut, ids.take(pa.array(place[parts.indices.to_numpy()])))

    def _composed(self, text: str) -> bool:
        """Whether normalising leaves letters and their marks as they are."""
        return self.tokenizer.normalizer is None or is_normalized("NFC", text)

    def _cut(self, text: str) -> str:
        """The text with ``CUT`` between its pieces; most texts have no white space but spaces and line ends, which are found faster."""
        if not text.replace("\n", "").isprintable():
            return CUT.join(self.cut(text))
        return text.replace(" ", CUT + " ").replace("\n", CUT + "\n").replace(" " + CUT, " ").replace("\n" + CUT, "\n")

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        whole = [CUT in text or any(s in text for s in self.special) or not self._composed(text) for text in texts]
        cut = pc.split_pattern(pa.array(["" if own else self._cut(text) for text, own in zip(texts, whole, strict=True)], pa.large_string()), CUT)
        if not len(cut):
            return []
        pieces = cut.flatten().dictionary_encode()
        ids = _joined(cut, self._pieces(pieces.dictionary).take(pieces.indices)).to_pylist()
        return [self._whole(text) if own else found for text, own, found in zip(texts, whole, ids, strict=True)]

    def encode_all(self, texts: Iterable[str | None], chars: int = 6_000_000) -> Iterator[bytes]:
        """As ``encode`` (null: empty), for any number of texts: about ``chars`` characters at a time."""
        some, size = [], 0
        for text in texts:
            some.append(text if isinstance(text, str) else "")
            size += len(some[-1])
            if size >= chars:
                yield from self.encode(some)
                some, size = [], 0
        yield from self.encode(some)


_ENCODERS: dict[str, PieceEncoder] = {}


def encoder(content: str) -> PieceEncoder:
    """The encoder of a vocabulary; a Python worker keeps it from task to task."""
    key = hashlib.md5(content.encode()).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS[key] = PieceEncoder(content)
    return _ENCODERS[key]
