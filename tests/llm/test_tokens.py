"""Token counts and packed sequences against whole texts given to the tokenizer."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from locusframe.llm.packing import balanced, cost, pack_documents
from locusframe.llm.token_counts import count_tokens
from locusframe.llm.tokens import vocabulary_path

TEXTS = [
    "Plain words, it's 2 o'clock.", "", None, "  two  spaces \n\n and\tlines   odd blank ", "x" * 5000, "end<|endoftext|>here <|endoftext|> x",
    "É́é ΑΣ ß " * 50, "word " * 9000, "\x1c a\x85b \x1f", "日本語 текст 12345", "same", "same", "J\u030c and LOUD Words", "<|ENDOFTEXT|> <|endoftext|> Up", "a \x01 b\x01 \x01c \u0301x",
    "\u0958, \u0130. it's... (ab!!) 10,000.5% x',y; <|endoftext|>. \u00e9, end.",
]  # made up for the test


def docs(spark):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)] + [(None, "no id", 1)], "doc_id long, text string, length int")


def test_counts(spark):
    path = vocabulary_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in count_tokens(docs(spark), path, batch_chars=100).collect()}
    for i, text in enumerate(TEXTS):
        assert got[i].n_tokens == len(tokenizer.encode(text or "", add_special_tokens=False)), text
        assert got[i].n_bytes == len((text or "").encode())
        assert got[i].over_limit == (got[i].n_tokens > 1024)
    assert count_tokens(docs(spark).limit(0), path).count() == 0


def test_every_token_is_packed_once(spark):
    path = vocabulary_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = pack_documents(docs(spark).filter("doc_id is not null"), path, size=256, block=8).toPandas()
    for i, text in enumerate(TEXTS):
        own = pieces[pieces.doc_id == i].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and set(own.doc_tokens) == {len(ids)}
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        assert (size := int(sequence.length.sum())) <= 256 and size & (size - 1) == 0
    with pytest.raises(ValueError):
        pack_documents(docs(spark), path, size=100)


def test_costs_are_balanced():
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 900, 300).tolist()
    count = sum(lengths) // 1024
    lengths[-1] += (count + 1) * 1024 - sum(lengths)
    sequences = balanced([(i, 0, n) for i, n in enumerate(lengths)], count + 1, 1024)
    loads = [sum(cost(n) for _, _, n in s) for s in sequences]
    in_order = np.add.reduceat([cost(n) for n in lengths], range(0, 300, 300 // count))
    assert all(sum(n for _, _, n in s) == 1024 for s in sequences)
    assert np.std(loads) < np.std(in_order)
