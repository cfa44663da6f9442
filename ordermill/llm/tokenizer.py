"""Whole-text token ids and counts from public tokenizer files.

``.json`` files are read by the tokenizers library and ``.model`` files by
sentencepiece.  Texts repeat words far more often than they bring new ones, so
for byte-level BPE files each distinct segment of a text is encoded once per
worker process and looked up afterwards.  Segments are cut only where the
library's own pre-splitting always cuts: before a single space or line feed
that stands between two visible characters, and between a letter and one
closing mark.  Ids are therefore those of the whole text.  Texts with other
spacing, and files with other splitting rules, are encoded as they are.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np

# Segments one worker process remembers before it starts afresh (about 150 bytes each).
REMEMBERED_SEGMENTS = 800_000
# Characters handled at once, which bounds the memory of a batch of long texts.
SLICE_CHARS = 1_000_000
# Characters of new segments encoded as one text.
LINE_CHARS = 20_000
_NO_SPACE = "\0"
_CLOSING = ".,;:!?"


def slices(texts: Sequence[str], chars: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Index ranges of consecutive texts holding about ``chars`` characters each."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > chars:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


class _Segments(dict):
    """Index of each segment seen; new ones wait in ``fresh`` to be encoded."""

    def __init__(self):
        self.fresh: list[str] = []

    def __missing__(self, segment: str) -> int:
        self[segment] = n = len(self)
        self.fresh.append(segment)
        return n


class WholeTextTokenizer:
    """Encodes whole texts exactly as the library behind the file does."""

    def __init__(self, path: str):
        self.pieces = path.endswith(".model")
        self._forget()
        if self.pieces:
            import sentencepiece

            self.model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.by_segment = False
            return
        # Spark runs one task per core; the library's own threads would compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.model.no_truncation()
        self.model.no_padding()
        with open(path, encoding="utf-8") as f:
            rules = json.load(f)
        split = rules.get("pre_tokenizer") or {}
        self.by_segment = (
            rules.get("normalizer") is None
            and split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space", True)
            and not any(
                t["lstrip"] or t["rstrip"] or t["single_word"] or any(c.isspace() or c in _CLOSING for c in t["content"])
                for t in rules.get("added_tokens", [])
            )
        )
        if self.by_segment:
            # One byte is one token.
            [self.line_feed], *marks = self.encode_plain(["\n", *_CLOSING])
            self.marks = {c: ids[0] for c, ids in zip(_CLOSING, marks)}

    def _forget(self) -> None:
        self.segments = _Segments()
        self.ids = np.zeros(1 << 16, np.uint32)
        self.used = 0
        self.starts = np.zeros(1 << 16, np.int64)
        self.counts = np.zeros(1 << 16, np.int64)

    def encode_plain(self, texts: Sequence[str]) -> list[list[int]]:
        """Ids of each text straight from the library."""
        if self.pieces:
            return self.model.encode(list(texts), num_threads=1)
        return [e.ids for e in self.model.encode_batch_fast(list(texts), add_special_tokens=False)]

    def encode_spans(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, first character and end character of each token of a text."""
        if self.pieces:
            found = self.model.encode(text, return_type="proto").pieces
            table = np.array([(p.id, p.begin, p.end) for p in found], np.int64).reshape(-1, 3)
            # Offsets count UTF-8 bytes: turn them into characters.
            lead = (np.frombuffer(text.encode("utf-8"), np.uint8) & 0xC0) != 0x80
            chars = np.concatenate([[0], np.cumsum(lead)])
            return table[:, 0], chars[table[:, 1]], chars[table[:, 2]]
        e = self.model.encode(text, add_special_tokens=False)
        table = np.array([(i, a, b) for i, (a, b) in zip(e.ids, e.offsets)], np.int64).reshape(-1, 3)
        return table[:, 0], table[:, 1], table[:, 2]

    def _split(self, text: str) -> list[str] | None:
        """Segments of a plainly spaced text, or None.

        A segment stands for itself after one space, unless it starts with a
        line feed or with the mark for "no space before".
        """
        words, separators = text.split(), text.count(" ") + text.count("\n")
        # So many words, and no other white space: every separator stands alone between two words.
        if _NO_SPACE in text or len(words) != separators + 1 or len(text) - len("".join(words)) != separators:
            return None
        return (_NO_SPACE + text).replace("\n", " \n").split(" ")

    def _encode_stems(self, stems: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of texts without line feeds, one after the other, and the first id and size of each.

        They are encoded many at a time with line feeds between them, which the
        library always splits off and no other text gives the id of.
        """
        lines = ["\n".join(stems[a:b]) for a, b in slices(stems, LINE_CHARS)]
        found = [np.array([*ids, self.line_feed], np.uint32) for ids in self.encode_plain(lines)]
        ids = np.concatenate(found)
        ends = np.flatnonzero(ids == self.line_feed)
        starts = np.concatenate([[0], ends[:-1] + 1])
        return ids, starts, ends - starts

    def _learn(self) -> None:
        """Encode the segments that no earlier text had."""
        fresh, self.segments.fresh = self.segments.fresh, []
        if not fresh:
            return
        stems: dict[str, int] = {}
        which, lead, tail = [], [], []
        for s in fresh:
            closed = len(s) > 2 and s[-1] in _CLOSING and s[-2].isalpha()
            stem = s[:-1] if closed else s
            begins_line = stem[0] == "\n"
            stem = stem[1:] if begins_line or stem[0] == _NO_SPACE else " " + stem
            which.append(stems.setdefault(stem, len(stems)))
            lead.append(begins_line)
            tail.append(self.marks[s[-1]] if closed else -1)
        ids, starts, sizes = self._encode_stems(list(stems))
        which, lead, tail = np.array(which), np.array(lead), np.array(tail)
        # A segment's ids: a line feed if it begins a line, those of its stem, its closing mark.
        inner = sizes[which]
        counts = inner + lead + (tail >= 0)
        begin = np.cumsum(counts) - counts
        new = np.empty(int(counts.sum()), np.uint32)
        new[begin[lead]] = self.line_feed
        new[(begin + counts - 1)[tail >= 0]] = tail[tail >= 0]
        step = np.arange(inner.sum()) - np.repeat(np.cumsum(inner) - inner, inner)
        new[np.repeat(begin + lead, inner) + step] = ids[np.repeat(starts[which], inner) + step]
        first, last = len(self.segments) - len(fresh), len(self.segments)
        while self.used + len(new) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while last > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
            self.counts = np.concatenate([self.counts, np.zeros_like(self.counts)])
        self.ids[self.used : self.used + len(new)] = new
        self.starts[first:last] = self.used + begin
        self.counts[first:last] = counts
        self.used += len(new)

    def _indexed(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, dict[int, list[int]]]:
        """Segment indexes of all texts, segments per text, and ids of unsplit texts."""
        if len(self.segments) > REMEMBERED_SEGMENTS:
            self._forget()
        parts = [self._split(t) if self.by_segment else None for t in texts]
        whole = [i for i, p in enumerate(parts) if p is None]
        plain = dict(zip(whole, self.encode_plain([texts[i] for i in whole]))) if whole else {}
        per_text = np.fromiter((len(p) if p else 0 for p in parts), np.int64, len(parts))
        look = self.segments.__getitem__
        index = np.fromiter(map(look, chain.from_iterable(p for p in parts if p)), np.int64, int(per_text.sum()))
        self._learn()
        return index, per_text, plain

    def count(self, texts: Sequence[str]) -> np.ndarray:
        """Tokens of each text."""
        out = np.zeros(len(texts), np.int64)
        for a, b in slices(texts):
            index, per_text, plain = self._indexed(texts[a:b])
            sums = np.concatenate([[0], np.cumsum(self.counts[index])])
            ends = np.cumsum(per_text)
            out[a:b] = sums[ends] - sums[ends - per_text]
            for i, ids in plain.items():
                out[a + i] = len(ids)
        return out

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Ids of each text as 32-bit unsigned integers."""
        out: list[np.ndarray] = []
        for a, b in slices(texts):
            index, per_text, plain = self._indexed(texts[a:b])
            counts = self.counts[index]
            ends = np.cumsum(counts)
            flat = self.ids[np.repeat(self.starts[index] - ends + counts, counts) + np.arange(counts.sum())]
            cuts = np.concatenate([[0], ends])[np.cumsum(per_text)]
            found = np.split(flat, cuts[:-1]) if len(cuts) else []
            for i, ids in plain.items():
                found[i] = np.array(ids, np.uint32)
            out.extend(found)
        return out


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> WholeTextTokenizer:
    """The tokenizer of a file, kept for the life of a worker process."""
    return WholeTextTokenizer(path)
