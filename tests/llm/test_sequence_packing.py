import os
from collections import defaultdict

import numpy as np
import pytest

from strata.llm import sequence_packing as sp
from strata.llm.secret_scan import load_encoding, vocabulary_path


def test_best_fit_equals_searching_all_sequences():
    rng = np.random.default_rng(7)
    for length in (1, 10, 64):
        sizes = rng.integers(1, length + 1, 300)
        rooms, want = [], [0] * len(sizes)
        for i in np.argsort(-sizes, kind="stable"):
            fits = [r for r in rooms if r >= sizes[i]]
            if fits:
                rooms.remove(min(fits))
                rooms.append(min(fits) - sizes[i])
            else:
                rooms.append(length - sizes[i])
        placed = sp.pack(sizes, length)
        filled = np.bincount(placed, sizes)
        assert sorted(length - filled) == sorted(rooms) and len(want) == len(placed)


@pytest.mark.parametrize("length", [4, 2048])
def test_every_token_can_be_read_back(spark, length):
    texts = {1: "one two three " * 9, 2: "", 3: None, 4: "short", 5: "x y" * 40, 6: "short", 7: "été 🎉"}
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()] + [(None, "no id", "")],
                                 "doc_id bigint, text string, input_ids string")
    rows = sp.packed_sequences(docs, vocabulary_path(), length).collect()
    found = defaultdict(dict)
    for r in rows:
        ids, position = np.frombuffer(r.input_ids, np.uint16), np.frombuffer(r.position_ids, np.uint16)
        assert len(ids) == len(position) == length and r.cu_seqlens[0] == 0
        for doc, offset, a, b in zip(r.doc_ids, r.doc_offsets, r.cu_seqlens[:-1], r.cu_seqlens[1:], strict=True):
            assert position[a:b].tolist() == list(range(b - a))
            found[doc][offset] = ids[a:b].tolist()
        assert set(ids[r.cu_seqlens[-1]:]) <= {50256}
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        encoding = load_encoding(f.read())
    read = {d: encoding.decode(sum((p[o] for o in sorted(p)), [])) for d, p in found.items()}
    assert read == {i: t for i, t in texts.items() if t} | {None: "no id"}
    assert sp.packed_sequences(docs.limit(0), vocabulary_path()).count() == 0
