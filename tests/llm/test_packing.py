import os
import random
import zlib

import numpy as np
import pytest
from corpus import frame, odd_texts, words
from tokenizers import Tokenizer

from thermoflow.llm.packing import pack_documents, plan_packing

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("capacity, groups", [(64, 4), (64, 512), (2048, 512)])
def test_plan_places_every_piece_and_wastes_little(capacity, groups):
    rng = random.Random(capacity)
    counts = {n: rng.randint(1, 50) for n in range(1, capacity + 1)}
    keys, sequences, total = plan_packing(counts, capacity, groups)
    filled = np.zeros(total, dtype=int)
    for length, count in counts.items():
        wanted = (length << 44) + np.arange(count)
        at = np.searchsorted(keys, wanted, side="right") - 1
        np.add.at(filled, sequences[at] + wanted - keys[at], length)
    assert filled.sum() == sum(n * c for n, c in counts.items())
    assert filled.max() <= capacity
    # Four sizes round a lot; that leaves gaps which no small piece may fit.
    assert total <= (1.3 if groups == 4 else 1.03) * -(-filled.sum() // capacity) + 1


def test_sequences_are_gapless_and_pieces_hold_the_tokens(spark):
    rng = random.Random(3)
    texts = odd_texts(rng) + ["x<|endoftext|> y", " two  spaces\n\n end "] + [" ".join(words(rng, rng.randint(1, 300))) for _ in range(60)]
    ids = [None, *range(1, len(texts))]
    rows = pack_documents(frame(spark, texts, ids=ids), VOCABULARY, capacity=256).collect()
    place = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == place.get(r.sequence_id, 0)
        place[r.sequence_id] = r.offset + r.length
    assert max(place.values()) <= 256
    tokenizer = Tokenizer.from_file(VOCABULARY)
    found = {(r.doc_id, r.piece): r for r in rows}
    total = 0
    for doc_id, text in zip(ids, texts):
        tokens = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        sizes = [len(tokens) % 256 or 256] + [256] * ((len(tokens) - 1) // 256)
        start = 0
        for piece, size in enumerate(sizes):
            r = found[doc_id, piece]
            assert (r.start, r.length, r.ids_crc32) == (start, size, zlib.crc32(tokens[start : start + size].tobytes()))
            start += size
            total += 1
    assert total == len(rows)


def test_empty_table_and_repeated_rows(spark):
    assert pack_documents(frame(spark, []), VOCABULARY).count() == 0
    assert pack_documents(frame(spark, ["a b", "a b", "a b"], ids=[1, 1, 1]), VOCABULARY).count() == 3
