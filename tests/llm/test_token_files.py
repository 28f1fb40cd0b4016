"""Token files: an exact round trip."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from basketry.llm.token_files import read_token_files, write_token_files


@pytest.mark.parametrize("width", [2, 4])
def test_round_trip(spark, scratch, width):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(i * 7 % 501, f"Text number {i}, it's  spaced\n{'long ' * (i % 40)}", i) for i in range(500)]
    rows += [(None, "no id", 1), (600, None, 2), (601, "", 3), (601, "", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, base int").repartition(5)
    parts = write_token_files(docs, path, f"{scratch}/tokens", 2, width)
    got = sorted(read_token_files(parts, width).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda x: -1 if x is None else x)
    plain, texts, start = Tokenizer.from_file(path), {r[0]: r[1] or "" for r in rows}, 0
    for r in got:
        ids = np.array([*plain.encode(texts[r.doc_id], add_special_tokens=False).ids, 2], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    empty = write_token_files(docs.limit(0), path, f"{scratch}/none", 2, width)
    assert read_token_files(empty, width).count() == 0
