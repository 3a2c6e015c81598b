from __future__ import annotations

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from tallymart.llm import token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_the_tokenizers(spark, data_root, fresh):
    plain = Tokenizer.from_file(PATH)
    odd = ["", " ", "  a", "a  b", "a   b \n c", "a\n\n b\t c ", "don't  we'll  x", "　 y", "<|endoftext|> z", "a <|endoftext|> z", "a<|endoftext|>. <|endoftext|>", "word " * 9000, "x" * 5000, "🙂 é\n"]
    texts = [(i - 3, t) for i, t in enumerate(odd)] + [(4, None), (4, "a"), (None, "b")]
    given = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    for docs in (spark.createDataFrame(texts, "doc_id long, text string"), given):
        written = token_files.write_token_files(docs, f"{fresh}/{docs.count()}", PATH)
        got = token_files.read_documents(written, f"{fresh}/{docs.count()}").orderBy("start").collect()
        ids = {}
        for i, t in docs.collect():
            ids.setdefault(i, []).append([*plain.encode(t or "", add_special_tokens=False).ids, 2])
        at = 0
        for r in got:
            match = [x for x in ids[r["doc_id"]] if zlib.crc32(np.array(x, "<u4")) == r["ids_crc32"]]
            assert match and r["n_tokens"] == len(match[0]) and r["start"] == at
            at += r["n_tokens"]
        assert len(got) == docs.count() and [r["doc_id"] for r in got] == sorted((r["doc_id"] for r in got), key=lambda x: (x is not None, x))


def test_sequences_are_padded_and_masked(spark, fresh):
    docs = spark.createDataFrame([(1, "a b " * 3000)], "doc_id long, text string")
    name = token_files.write_token_files(docs, fresh, PATH).first()
    files, root = token_files.open_folder(fresh)
    file = token_files.TokenFile(files, f"{root}/{name['name']}.sequences")
    ids, mask = file.sequence(name["n_ids"] // token_files.LENGTH)
    assert len(ids) == token_files.LENGTH and mask.sum() == name["n_ids"] % token_files.LENGTH and ids[mask][-1] == 2
