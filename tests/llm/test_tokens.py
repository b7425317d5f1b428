"""Token counts and trie BPE encoding against the tokenizer libraries."""

import os
import random
import struct

import sentencepiece
from corpus import frame, odd_texts, words
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from thermoflow.llm.bpe_trie import encode_text
from thermoflow.llm.token_counts import _encoder, count_tokens, parts
from thermoflow.llm.tokens import byte_bpe

FOLDER = os.environ["TOKENIZER_DIR"]


def corpus(rng):
    odd = ["Don't STOP!! it's 'sx ΑΣ Σas ÉCOLE", "<|startoftext|>Hi<|endoftext|> x", "a\x1cb !\x1c! \x85 \xa0 x", "½ ² 12345 ٣ İstanbul ǅ", "aaaaaaaaaaaaaaaaaaaaaaaaa", "  two  spaces\n\n", "<s> x </s>"]
    return odd_texts(rng) + odd + [" ".join(words(rng, rng.randint(1, 900), rng.choice(["en", "de"]))) for _ in range(30)]


def test_counts_equal_the_libraries(spark):
    texts = corpus(random.Random(1))
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    wanted = {i: (len(model.encode(t or "")), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}
    columns = [count_tokens(F.col("text"), os.path.join(FOLDER, f)).alias(n) for n, f in (("a", "piece_bpe_32k.model"), ("b", "byte_bpe_50k.json"))]
    assert {r.doc_id: (r.a, r.b) for r in frame(spark, texts).select("doc_id", *columns).collect()} == wanted


def test_cuts_never_change_counts():
    rng = random.Random(2)
    for file in ("piece_bpe_32k.model", "byte_bpe_50k.json"):
        encode, cut = _encoder(os.path.join(FOLDER, file))
        assert cut is not None
        for text in corpus(rng)[7:]:
            text = (text or "")[:5000]
            assert sum(encode(list(parts(text, cut, 20)))) == encode([text])[0]


def test_long_white_space_has_the_ids_of_the_library():
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    tokenizer, encoder = Tokenizer.from_file(path), byte_bpe(path)
    mixed = "".join(random.Random(4).choices(" \n\t\r\u3000", k=60_000))
    texts = [" " * 30_001 + "word", "a" + "\n" * 30_000, "x" + mixed + "b c", mixed, "  <|endoftext|>" + " " * 20_000 + "<|endoftext|>\n\ny"]
    for text in texts:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.ids(text) == struct.pack(f"<{len(ids)}I", *ids)
    # Far beyond what the library's own split pattern can take.
    assert len(encoder.ids("a" + " " * 1_200_000 + "b")) > 8


def test_trie_encoding_equals_the_library_and_decodes(spark):
    texts = corpus(random.Random(3))
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    for r in frame(spark, texts).select("text", encode_text(F.col("text"), path, block_chars=2000).alias("e")).collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert bytes(r.e.ids) == struct.pack(f"<{len(ids)}I", *ids)
        assert bytes(r.e.decoded).decode() == tokenizer.decode(ids, skip_special_tokens=False)


def test_empty_table(spark):
    docs = frame(spark, [])
    assert docs.select(count_tokens(F.col("text"), os.path.join(FOLDER, "piece_bpe_32k.model"))).count() == 0
    assert docs.select(encode_text(F.col("text"), os.path.join(FOLDER, "word_bpe_49k.json"))).collect() == []
