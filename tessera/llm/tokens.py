"""Token ids of whole texts, with each distinct word encoded once per task process."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tessera.llm.arrow_text import return_memory, split_words

_TAIL = ".,;:!?"
_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_is_plain_lower = re.compile(f"[{_LETTERS}]+").fullmatch
_MAX_WORDS = 200_000
_CALL_WORDS = 200
# Text to encode at a time: the arrays for a slice take some fifty times its size.
ENCODED_BYTES = 1 << 20


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class TextEncoder:
    """Encode texts with a ``tokenizers`` file, special tokens not added.

    A vocabulary that drops white space encodes each word by itself, so the
    ids of a text are those of its words in turn. Words are kept with their
    ids until the task ends (at most 200,000 or so, then the store starts
    afresh), which saves most of the work on any natural text. Where the
    vocabulary also parts a word from the punctuation after it, and ignores the
    case of plain Latin words, those variants share one entry. Where it also
    leaves such a word in one piece, the word goes to the vocabulary's model
    directly, without the patterns that clean and split texts, which take most
    of the time. Other vocabularies encode whole texts. Which of this holds is
    tried when the file is read.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        ids = self._whole
        self.by_word = ids(" \n\t ") == [] and all(
            ids(f"{a}{gap}{b}") == ids(a) + ids(b) for a in ("one", "Two.", "3é") for b in ("four", ".5", "é") for gap in " \n"
        )
        self._cut_tail = self.by_word and all(
            ids(a + b) == ids(a) + ids(b) for a in ("one", "ab", "z") for b in (*_TAIL, "...", "?!", ".,")
        )
        form = self._tokenizer.normalizer
        self._fold = self.by_word and bool(form) and form.normalize_str(_LETTERS[:26].upper() + _LETTERS[26:]) == _LETTERS
        self._model = self._tokenizer.model
        self._spelling = self._letters_as_spelled() if self._fold else {}
        self._direct = bool(self._spelling) and all(
            ids(w) == self._plain(w) for w in (*_LETTERS, _LETTERS, _LETTERS[::-1], "the", "words", "größe", "élèves", "señor", "straße")
        )
        self.clear()

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _letters_as_spelled(self) -> dict[int, str]:
        """How the model's entries spell each plain letter; nothing if an added token could be part of a plain word."""
        if any(_is_plain_lower(t.content.strip().lower()) for t in self._tokenizer.get_added_tokens_decoder().values()):
            return {}
        split = self._tokenizer.pre_tokenizer
        return str.maketrans({c: "".join(piece for piece, _ in split.pre_tokenize_str(c)) if split else c for c in _LETTERS})

    def _plain(self, word: str) -> list[int]:
        """The ids of a word of plain lower-case letters."""
        return [token.id for token in self._model.tokenize(word if word.isascii() else word.translate(self._spelling))]

    def clear(self) -> None:
        """Forget all words."""
        self._slots: dict[str, int] = {"": 0}
        self._ids = np.zeros(1 << 16, np.uint32)
        self._used = 0
        self._start = np.zeros(1, np.int64)
        self._count = np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        starts, counts, found = [], [], []
        used = self._used
        plain = [w for w in words if _is_plain_lower(w)] if self._direct else []
        if plain:
            coded = [self._plain(w) for w in plain]
            count = np.fromiter(map(len, coded), np.int64, len(coded))
            found.append(np.fromiter(chain.from_iterable(coded), np.uint32, count.sum()))
            starts.append(used + np.cumsum(count) - count)
            counts.append(count)
            used += len(found[0])
            words = plain + [w for w in words if not _is_plain_lower(w)]
        for i in range(len(plain), len(words), _CALL_WORDS):
            part = words[i : i + _CALL_WORDS]
            coded = self._tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            found.append(np.array(coded.ids, np.uint32))
            count = np.bincount(np.array(coded.word_ids, np.int64), minlength=len(part))
            starts.append(used + np.cumsum(count) - count)
            counts.append(count)
            used += len(coded.ids)
        self._slots.update(zip(words, range(len(self._slots), len(self._slots) + len(words)), strict=True))
        if used > len(self._ids):
            self._ids = np.concatenate([self._ids[: self._used], np.zeros(2 * used - self._used, np.uint32)])
        self._ids[self._used : used] = np.concatenate(found)
        self._used = used
        self._start = np.concatenate([self._start, *starts])
        self._count = np.concatenate([self._count, *counts])

    def _find(self, words: pa.Array) -> np.ndarray:
        """The slot of each word; words not met before are encoded first."""
        coded = words.dictionary_encode()
        known = self._slots
        names = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if any(fresh := [w not in known for w in names]):
            self._learn([w for w, is_new in zip(names, fresh, strict=True) if is_new])
        return np.fromiter(map(known.__getitem__, names), np.int64, len(names))[coded.indices.to_numpy(zero_copy_only=False)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's ids start, with the total at the end (null: no ids)."""
        if not self.by_word:
            lists = [self._whole(t) if t else [] for t in texts.to_pylist()]
            return (
                np.fromiter((i for ids in lists for i in ids), np.uint32),
                np.concatenate([[0], np.cumsum([len(ids) for ids in lists], dtype=np.int64)]).astype(np.int64),
            )
        order, heads, offsets = split_words(texts)
        if not len(order):
            return np.zeros(0, np.uint32), offsets
        if len(self._slots) > _MAX_WORDS:
            self.clear()
        tails = pa.array([""])
        tail_of = np.zeros(len(heads), np.int64)
        if self._cut_tail:
            cut = pc.utf8_rtrim(heads, characters=_TAIL)
            cut = pc.if_else(pc.match_substring_regex(cut, "[A-Za-z]$"), cut, heads)
            ends = pc.binary_length(cut).to_numpy(zero_copy_only=False) < pc.binary_length(heads).to_numpy(zero_copy_only=False)
            coded = pc.replace_substring_regex(heads.filter(pa.array(ends)), f"^.*[^{_TAIL}]", "").dictionary_encode()
            tails = pa.concat_arrays([tails, coded.dictionary])
            tail_of[ends] = coded.indices.to_numpy(zero_copy_only=False) + 1
            heads = cut
        if self._fold:
            heads = pc.if_else(pc.match_substring_regex(heads, _PLAIN_WORD), pc.utf8_lower(heads), heads)
        both = np.empty((len(order), 2), np.int64)
        both[:, 0] = self._find(heads)[order]
        both[:, 1] = self._find(tails)[tail_of][order]
        both = both.ravel()
        count = self._count[both]
        ends = np.concatenate([[0], np.cumsum(count)])
        ids = self._ids[np.repeat(self._start[both] - ends[:-1], count) + np.arange(ends[-1])]
        return ids, ends[2 * offsets]


@lru_cache(maxsize=2)
def _process_encoder(tokenizer_json: str) -> TextEncoder:
    return TextEncoder(tokenizer_json)


@contextmanager
def text_encoder(tokenizer_json: str) -> Iterator[TextEncoder]:
    """A vocabulary's encoder for one task. The process keeps the vocabulary for later tasks, but not the words met."""
    encoder = _process_encoder(tokenizer_json)
    try:
        yield encoder
    finally:
        encoder.clear()
        return_memory()


def read_tokenizer(path: str) -> str:
    """The vocabulary file's content, which tasks get with their code; its size doesn't depend on the data."""
    with open(path, encoding="utf-8") as file:
        return file.read()
