"""Token counts of texts, encoded in even batches inside Arrow functions.

Only lengths leave the function.  Long texts are cut at boundaries that no token can span,
so memory stays bounded and a very long text costs no more per byte than a short one.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PART_CHARS = 2_000
BATCH_CHARS = 250_000


@lru_cache(maxsize=2)
def _encoder(path: str) -> tuple[Callable[[list[str]], list[int]], re.Pattern | None]:
    """A function from texts to their token counts, and where a text may be cut.

    The cut pattern matches what is left out between two parts; it is ``None`` when the
    vocabulary gives no safe boundary.
    """
    if path.endswith(".json"):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        spec = json.loads(tokenizer.to_str())
        plain = (spec["pre_tokenizer"] or {}).get("type") == "ByteLevel" and not spec["normalizer"] and not spec["pre_tokenizer"]["add_prefix_space"]
        # The space belongs to the word behind it.
        cut = re.compile(r"(?<=[A-Za-z0-9.,])(?= [A-Za-z0-9])") if plain else None
        return lambda texts: [len(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], cut

    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    spans_words = any("▁" in model.id_to_piece(i).lstrip("▁") for i in range(model.get_piece_size()))
    # Every part gets a word start of its own, which stands for the single space left out.
    marks_start = model.encode("a", out_type=str)[:1] and model.encode("a", out_type=str)[0].startswith("▁")
    cut = re.compile(r"(?<=[A-Za-z0-9.,]) (?=[A-Za-z0-9])") if marks_start and not spans_words else None
    return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)], cut


def parts(text: str, cut: re.Pattern | None, size: int = PART_CHARS) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, cut at safe boundaries only."""
    start = 0
    while cut is not None and len(text) - start > size:
        found = cut.search(text, start + size)
        if not found:
            break
        yield text[start : found.start()]
        start = found.end()
    yield text[start:]


def count_tokens(text: Column, tokenizer: str) -> Column:
    """Number of tokens of a text, without begin, end or added special tokens.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file or a ``sentencepiece`` model that
    every executor can read.  Null texts count as empty.
    """

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode, cut = _encoder(tokenizer)
        for texts in batches:
            totals = np.zeros(len(texts), dtype=np.int64)
            batch, rows, filled = [], [], 0
            for row, text in enumerate(texts):
                for part in parts(text.as_py() or "", cut):
                    batch.append(part)
                    rows.append(row)
                    filled += len(part)
                    if filled >= BATCH_CHARS:
                        np.add.at(totals, rows, encode(batch))
                        batch, rows, filled = [], [], 0
            if batch:
                np.add.at(totals, rows, encode(batch))
            yield pa.array(totals)

    return count(text)
