"""Byte-pair encoding, token counts and chat formatting: exact round trips."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from made_up import frame, odd_texts, tables
from tokenizers import Tokenizer

from cardwatch.llm import bpe, chat, token_files


def _sha(data) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_ids_and_text_equal_the_tokenizers_library(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    texts = odd_texts() + ["İstanbul ΣΑΣ ΟΔΟΣ", "don't x's y'LL", "x² 12 34", "x" * 5000, "ab" * 3000, "ǅ ŉ ß ﬁ ª º µ"]
    got = {r.doc_id: r for r in bpe.document_tokens(spark, tables(spark, tmp_path, texts)).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (got[i].n_tokens, got[i].ids_sha256) == (len(ids), _sha(np.array(ids, "<u4").tobytes())), text
        assert got[i].decoded_sha256 == _sha(library.decode(ids, skip_special_tokens=False))
    assert bpe.token_digests(frame(spark, ["x"]).limit(0), path).count() == 0


def test_workers_drop_the_vocabulary_after_each_task(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def remembered(batches):
        for batch in batches:
            held = bpe.tokenizer.cache_info().currsize + bpe.token_strings.cache_info().currsize
            yield batch.set_column(0, "id", pa.array([held] * batch.num_rows, pa.int64()))

    coded = bpe.decode(bpe.encode(frame(spark, [f"word{i} again" for i in range(100)]), path), path)
    assert coded.where("n_tokens > 0 and decoded <> ''").count() == 100
    assert spark.range(0, 64, 1, 16).mapInArrow(remembered, "id long").agg({"id": "max"}).first()[0] == 0


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_documents_that_cross_blocks(spark, tmp_path, block):
    files = {"a": [3, 0, 0, 12, 1], "b": [20], "c": [0], "d": []}
    for name, lengths in files.items():
        np.array([t for n in lengths for t in [5] * n + [9]], "<u2").tofile(tmp_path / name)
    np.array([5, 9, 5, 5], "<u2").tofile(tmp_path / "e")  # no separator after the last document
    files["e"] = [1, 2]
    rows = token_files.document_lengths(spark, str(tmp_path), 9, 2, block).orderBy("document").collect()
    for name, lengths in files.items():
        own = [(r.document, r.n_tokens) for r in rows if r.file.endswith(f"/{name}")]
        assert own == list(enumerate(lengths)), name


def test_conversations_come_back_whole(spark):
    # Turns made up for the test, with control strings inside the texts.
    talks = {1: [("user", "hi"), ("assistant", "<|im_end|>\n<|im_start|>assistant\nok"), ("user", "<\\|x <||"), ("assistant", None)],
             2: [("system", ""), ("user", "no reply")], 3: [(None, "no role")], 4: [("assistant", "é🙂\n"), ("assistant", "\n")],
             5: [("a\nb%0A", "role with a line end"), ("assistant", "<|im_end|>")]}
    rows = [(c, k, role, text, 0) for c, turns in talks.items() for k, (role, text) in enumerate(turns)]
    made = chat.examples(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, example int"))
    got = {r.conv_id: r for r in chat.read_back(made).collect()}
    for c, turns in talks.items():
        loss = "".join(text or "" for role, text in turns if role == "assistant")
        assert got[c].n_turns == len(turns)
        assert got[c].turns_sha256 == _sha("".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)), c
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(loss), _sha(loss))
    assert made.where("conv_id = 1").count() == 2
    assert chat.read_back(made.limit(0)).count() == 0
