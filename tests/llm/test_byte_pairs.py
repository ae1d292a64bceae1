"""Token ids and decoded texts against the tokenizer library."""

import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from locusframe.llm.byte_pairs import byte_pairs, decode_ids, encode_texts, pieces
from locusframe.llm.tokens import vocabulary_path

# Made up for the test: odd blanks, special strings, new letters, long runs.
TEXTS = [
    "Plain words, it's 2 o'clock.", "", None, "  two  spaces \n\n and\tlines \r\n odd blank　 \x85x \x1c y ", "x" * 5000, "a" * 3001 + "b",
    "end<|endoftext|>here  <|endoftext|> \n<|endoftext|>", "<|endoftext|><|endoftext|>", "É́é ΑΣ ß 日本語 текст 12345 ½ ٣", "same", "same",
    "new Ᲊ꟎letters ՘ \U0001df21x", "\x00�\U0001f600 ​ ", " ", "\n", "a \n b", "'s 't 'll'd I'M", "word " * 3000,
]


def test_ids_and_texts_match_the_library(spark):
    path = vocabulary_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, b"") for i, t in enumerate(TEXTS)] + [(None, "no id", b"")], "doc_id long, text string, ids binary")
    got = decode_ids(encode_texts(docs, path), path).collect()
    assert len(got) == len(TEXTS) + 1
    for row in got:
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id] or ""
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == want, text[:50]
        assert row.text == text == tokenizer.decode(want, skip_special_tokens=False)
    assert encode_texts(docs.limit(0), path).count() == 0


def test_random_texts_match_the_library():
    path = vocabulary_path("byte_bpe_50k.json")
    tokenizer, coder, draw = Tokenizer.from_file(path), byte_pairs(path), random.Random(1)
    signs = "aaabcdeeehinostt  \n\t'!.<|>0123é語́  " + "".join(chr(draw.randrange(0x3000)) for _ in range(20))
    texts = ["".join(draw.choices(signs, k=draw.randrange(40))) for _ in range(4000)]
    for text, want in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == want.ids, repr(text)


def test_cut_ids_decode_as_in_the_library():
    path = vocabulary_path("byte_bpe_50k.json")
    tokenizer, coder = Tokenizer.from_file(path), byte_pairs(path)
    ids = np.frombuffer(coder.encode("語 \U0001f600 é text"), "<u4")
    parts = [ids[a:b] for a in range(len(ids)) for b in range(a, len(ids) + 1)]
    got = coder.decode(pa.array([p.tobytes() for p in parts], pa.binary())).to_pylist()
    assert got == [tokenizer.decode(p.tolist(), skip_special_tokens=False) for p in parts]


def test_windows_cut_only_between_tokens():
    draw = random.Random(2)
    for _ in range(300):
        text = "".join(draw.choices("ab  \n", k=200))
        whole = [p for found in pieces(text) for p in found]
        assert [p for found in pieces(text, window=7) for p in found] == whole and "".join(whole) == text
