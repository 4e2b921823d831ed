"""Token ids of columns of text from a tokenizer file.

Many tokenizers drop white space and treat each word by itself.  For those, a
worker encodes each word once, all new words of a block of texts in one call, and
looks up the rest, which gives the tokenizer's own ids several times faster.
Others get whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tablelearn.llm.memory import kept

#: Words that a worker remembers; at the limit it starts anew, which changes speed only.
REMEMBERED = 1_000_000
#: Bytes of text that are encoded together; a longer text is a block of its own.
BLOCK = 1 << 22
#: Marks that many tokenizers part from a letter before them.
MARKS = "!#$%&*,-.:;?|"


class TextEncoder:
    """Encodes Arrow columns of text without special tokens at their ends."""

    def __init__(self, tokenizer_json: str):
        self.known: dict[str, bytes] = {}
        self.tokenizer = t = Tokenizer.from_str(tokenizer_json)
        t.no_truncation(), t.no_padding()
        one, two = (t.encode(x, add_special_tokens=False).ids for x in ("day", "light"))
        self.by_word = all(t.encode(x, add_special_tokens=False).ids == one + two for x in ("day light", "day\n\tlight "))
        self.lowers = bool(t.normalizer) and t.normalizer.normalize_str("A") == "a"
        parts = lambda text: [part for part, _ in t.pre_tokenizer.pre_tokenize_str(text)] if t.pre_tokenizer else [text]
        self.parts_marks = all(parts(f"day{mark}") == parts("day") + parts(mark) for mark in MARKS) and len(parts("day.")) == 2
        self.special = "|".join(re.escape(token.content) for token in t.get_added_tokens_decoder().values())

    def _learn(self, words: list[str]) -> None:
        found = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, "<u4").tobytes()
        ends = 4 * np.cumsum(np.bincount(np.array(found.word_ids, np.int64), minlength=len(words)))
        self.known.update(zip(words, (ids[a:b] for a, b in pairwise([0, *ends.tolist()]))))

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one text after the other, and where each text's ids end; no text may be null."""
        if not self.by_word:
            each = [self.tokenizer.encode(text, add_special_tokens=False).ids for text in texts.to_pylist()]
            return np.array([x for ids in each for x in ids], "<u4"), np.cumsum([len(ids) for ids in each])
        # The fewer different words, the less there is to encode; texts with special tokens stay as they are.
        plain = pc.ascii_lower(texts) if self.lowers else texts
        if self.parts_marks:
            plain = pc.replace_substring_regex(plain, f"([A-Za-z])([{re.escape(MARKS)}]+\\s)", "\\1 \\2")
        texts = pc.if_else(pc.match_substring_regex(texts, self.special, ignore_case=True), texts, plain)
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        new = [word for word in distinct if word not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, distinct
        self._learn(new)
        packed = pa.array(map(self.known.__getitem__, distinct), pa.large_binary()).take(words.indices)
        _, ends, ids = packed.buffers()
        ends = np.frombuffer(ends, np.int64)[split.offsets.to_numpy()[1:]] // 4
        return np.frombuffer(ids or b"", "<u4", ends[-1]), ends


def encoded(texts: pa.Array, tokenizer_json: str, end_id: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """(rows, ids, bounds) of one block of texts after the other.

    Each text has its ids and ``end_id``, a null text the latter alone; ``bounds`` are
    the places where texts begin, and the end of the last.
    """
    # This worker's encoder, kept from task to task.
    encoder = kept(("tokenizer", hash(tokenizer_json)), lambda: TextEncoder(tokenizer_json))
    texts = pc.fill_null(texts, "")
    block = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // BLOCK
    for begin, end in pairwise([0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)]):
        if begin < end:
            ids, ends = encoder.ids(texts[begin:end])
            yield slice(begin, end), np.insert(ids, ends, end_id), np.concatenate(([0], ends + np.arange(1, len(ends) + 1)))
