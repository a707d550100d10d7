"""Token ids of whole texts from a ``tokenizers`` vocabulary file, for use inside Spark tasks."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np

#: Distinct words whose ids one Python worker remembers before it drops those not in use.
REMEMBERED_WORDS = 400_000
#: New words encoded as one short text.
GROUP = 50
#: Characters of text encoded at a time.
SLICE_CHARS = 1_000_000
#: Documents of a batch that are Python strings at a time.
SLICE_DOCUMENTS = 500

_LETTERS = "0-9A-Za-zÀ-ÖØ-öø-ɏ"
_MARKS = re.escape("!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~")  # no apostrophe, as "'s" is a piece of its own
#: Words and marks with the blank before them; what holds other characters reaches to the next blank.
WORDS = re.compile(rf" ?(?:[{_LETTERS}]++(?=[{_MARKS}\n ]|\Z)|[{_MARKS}]++(?=[{_LETTERS} ]|\Z)|[{_MARKS}]*+\n(?=[{_LETTERS}])|[^ ]+)| ")

_loaded: dict[str, TextEncoder] = {}


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def text_encoder(path: str) -> TextEncoder:
    """The encoder of this vocabulary, loaded once per Python worker."""
    if path not in _loaded:
        _loaded[path] = TextEncoder(path)
    return _loaded[path]


class TextEncoder:
    """Encodes texts with a byte-level BPE vocabulary, each distinct word once.

    A byte-level vocabulary of this kind never merges across a space that follows
    a visible character, nor between a letter or digit and a mark or line end, and
    the space belongs to the word behind it.  So the ids of a text are the joined ids
    of its words and marks, each with its leading space.  Texts that have blanks in a
    row are encoded as a whole, as are all texts when the vocabulary is of another kind.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        size = self.tokenizer.get_vocab_size()
        self.starts_word = np.zeros(size, dtype=bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.starts_word[i] = token.startswith("Ġ")
        splitter = str(self.tokenizer.pre_tokenizer)
        self.by_word = splitter.startswith("ByteLevel(add_prefix_space=False") and "use_regex=True" in splitter \
            and self.tokenizer.normalizer is None \
            and all(token.special for token in self.tokenizer.get_added_tokens_decoder().values())
        #: Each known word has a number, which is the place of its ids; a new one gets the next number.
        self.words: dict[str, int] = defaultdict(None)
        self.words.default_factory = self.words.__len__
        self.ids: list[bytes | None] = []

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; null is an empty text."""
        return list(self.encoded(texts))

    def encoded(self, texts: Sequence[str | None]) -> Iterator[bytes]:
        """The same, with the ids of a slice of the texts in memory at a time."""
        part: list[str] = []
        chars = 0
        for text in texts:
            part.append(text or "")
            chars += len(part[-1])
            if chars >= SLICE_CHARS:
                yield from self._encode_slice(part)
                part, chars = [], 0
        yield from self._encode_slice(part)

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def _encode_slice(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return self._whole(texts)
        number = self.words.__getitem__
        split = [list(map(number, WORDS.findall(text))) for text in texts]
        new = list(islice(reversed(self.words), len(self.words) - len(self.ids)))[::-1]
        self.ids += [None] * len(new)
        alone = [w for w in new if w[0] != " "]
        for word, raw in zip(alone, self._whole(alone)):
            self.ids[self.words[word]] = raw
        self._learn([w[1:] for w in new if w[0] == " "])
        out, known = [], self.ids.__getitem__
        for text, words in zip(texts, split):
            try:
                out.append(b"".join(map(known, words)))
            except TypeError:  # blanks in a row
                out += self._whole([text])
        if len(self.ids) > REMEMBERED_WORDS:  # the words of these texts stay, common ones among them
            used = set().union(*split)
            words = [w for w, i in self.words.items() if i in used]
            self.ids = [self.ids[self.words[w]] for w in words]
            self.words.clear()
            self.words.update(zip(words, range(len(words))))
        return out

    def _learn(self, new: list[str]) -> None:
        """Remember the ids of new words that follow a blank; there are none for words that can't be encoded on their own."""
        words = [w for w in new if w and not w[0].isspace()]
        groups = [words[i:i + GROUP] for i in range(0, len(words), GROUP)]
        found = self.tokenizer.encode_batch_fast([" " + " ".join(g) for g in groups], add_special_tokens=False)
        for group, encoding in zip(groups, found):
            ids = np.array(encoding.ids, dtype="<u4")
            cuts = (4 * np.flatnonzero(self.starts_word[ids])).tolist()
            if len(cuts) == len(group):
                raw = ids.tobytes()
                cuts.append(len(raw))
                parts = map(raw.__getitem__, map(slice, cuts, cuts[1:]))
            else:
                parts = self._whole([" " + w for w in group])
            for word, part in zip(group, parts):
                self.ids[self.words[" " + word]] = part


def encoded_documents(batches: Iterator, path: str, end_id: int) -> Iterator[tuple[int, bytes]]:
    """``(doc_id, ids)`` of Arrow batches with ``doc_id`` and ``text``; each document ends with ``end_id``."""
    encoder, end = text_encoder(path), np.array([end_id], dtype="<u4").tobytes()
    for batch in batches:
        for first in range(0, batch.num_rows, SLICE_DOCUMENTS):
            part = batch.slice(first, SLICE_DOCUMENTS)
            for doc_id, raw in zip(part.column("doc_id").to_pylist(), encoder.encoded(part.column("text").to_pylist())):
                yield doc_id, raw + end
