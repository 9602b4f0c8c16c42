"""The encoder against the tokenizers library, on real tables and odd texts."""

import os

import numpy as np
from tokenizers import Tokenizer

from lakesync.llm import bpe

# Invented texts with unusual characters.
ODD = [
    None, "", " \n\t", "Hello, WORLD's 123 l'été", "<|endoftext|>x<|startoftext|>", "ΑΣ ΣΑΣ İstanbul ǅ", "é ﬁ  x y",
    "日本語のテキスト 🎉🎉 मानक", "aaaa" * 3000, "!!!???...--==", "\x00\x01 \x85 ​", "don't we'll I'D", "١٢٣ ²³",
]


def test_encode_and_decode_match_the_library(spark, data_root):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([(-i, t) for i, t in enumerate(ODD, 1)], "doc_id long, text string"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = bpe.encode_texts(docs, bpe.vocabulary_text()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == want, texts[row.doc_id][:50]
        assert row.decoded == library.decode(want, skip_special_tokens=False)
