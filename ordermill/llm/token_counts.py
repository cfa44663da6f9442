"""Token counts of whole documents, with huge ones encoded in overlapping chunks.

A huge text encoded in one call needs memory many times its length.  Such a
text is cut into chunks that overlap.  Each chunk is encoded with character
offsets, and two neighbours are spliced inside their overlap at a boundary
that is proven stable: a single space between two visible characters, where no
supported tokenizer joins text, at which both encodings have a token edge and
around which both hold the same run of tokens.  Where the overlap has no such
boundary it is doubled, in the end up to the rest of the text, so the sum is
always the count of the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.tokenizer import WholeTextTokenizer, load_tokenizer

CHUNK_CHARS = 50_000
OVERLAP_CHARS = 500
# Tokens on either side of a splice that both encodings must share.
SHARED_TOKENS = 4
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def _around(spans, cut: int, shift: int):
    """Tokens next to a cut, as (id, start, end) in the text; None without an edge there."""
    ids, starts, ends = spans
    at = int(np.searchsorted(starts, cut - shift))
    if at and ends[at - 1] > cut - shift:
        return None
    low, high = at - SHARED_TOKENS, at + SHARED_TOKENS
    if low < 0 or high > len(ids):
        return None
    return at, [(int(i), int(a) + shift, int(b) + shift) for i, a, b in zip(ids[low:high], starts[low:high], ends[low:high])]


def _splice(text: str, left, left_start: int, right, right_start: int, left_end: int) -> tuple[int, int] | None:
    """Token positions in both encodings of the stable boundary nearest the overlap's middle."""
    middle = (right_start + left_end) // 2
    cuts = [m.start() for m in _SINGLE_SPACE.finditer(text, right_start, left_end)]
    for cut in sorted(cuts, key=lambda c: abs(c - middle)):
        a, b = _around(left, cut, left_start), _around(right, cut, right_start)
        if a and b and a[1] == b[1]:
            return a[0], b[0]
    return None


def spliced_count(model: WholeTextTokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of a text, encoded at most about ``chunk`` characters at a time."""
    start, end = 0, min(len(text), chunk)
    left, taken, total = model.encode_spans(text[:end]), 0, 0
    while end < len(text):
        width, next_end, met = overlap, min(len(text), end + chunk), None
        while met is None:
            next_start = max(start, end - width)
            right = model.encode_spans(text[next_start:next_end])
            if next_start == start:
                # The overlap is all of the left chunk: the longer encoding replaces it.
                met = taken, taken
            else:
                met = _splice(text, left, start, right, next_start, end)
            width *= 2
        total += met[0] - taken
        start, end, left, taken = next_start, next_end, right, met[1]
    return total + len(left[0]) - taken


def token_counts(
    docs: DataFrame,
    tokenizer: str,
    limit: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk: int = CHUNK_CHARS,
    overlap: int = OVERLAP_CHARS,
) -> DataFrame:
    """UTF-8 bytes, tokens and whether they exceed ``limit``, for every row of ``docs``.

    Null texts count as empty, with no bytes and no tokens.  Ids are passed on
    as they are, null and repeated ones too; other columns are not read.
    ``tokenizer`` is a file path that every executor can open.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = load_tokenizer(tokenizer)
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            huge = [i for i, t in enumerate(texts) if len(t) > chunk]
            tokens = model.count(["" if len(t) > chunk else t for t in texts])
            for i in huge:
                tokens[i] = spliced_count(model, texts[i], chunk, overlap)
            yield pd.DataFrame({"id": batch["id"], "n_bytes": batch["n_bytes"], "n_tokens": tokens})

    source = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
    )
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInPandas(count, f"id {id_type}, n_bytes long, n_tokens long").select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
