import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerline.llm.jobs import tokenizer_file
from ledgerline.llm.packing import pack_examples

# Texts made up for the test; one writes out a special token.
TEXTS = {
    1: "The quick brown fox. " * 300,
    2: "",
    3: None,
    4: "déjà vu,  two  spaces\n\n\tand <|endoftext|> 中文   1234's",
    5: "x" * 5000,
    6: "long" + " " * 1_000_000 + "gap",
    **{i: "word " * (i % 37) + str(i) for i in range(10, 400)},
}


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in TEXTS.items()}


def test_every_id_lies_in_exactly_one_piece_and_limits_hold(documents, expected):
    rows = pack_examples(documents(TEXTS).repartition(2), tokenizer_file(), 256, 8, 200).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.tokens, "<u4").tolist()
        assert len(ids) == r.length and r.doc_tokens == len(expected[r.doc_id])
        pieces[r.doc_id].append((r.start, ids))
        sequences[r.sequence_id].append(r)
    assert {i: sum((ids for _, ids in sorted(p)), []) for i, p in pieces.items()} == expected
    for members in sequences.values():
        members.sort(key=lambda r: r.offset)
        ends = np.cumsum([0] + [r.length for r in members])
        assert [r.offset for r in members] == ends[:-1].tolist()
        assert ends[-1] <= 256 and len(members) <= 8 and sum(r.loss_tokens for r in members) <= 200


def test_little_padding(documents):
    texts = {i: "word " * (i * 7919 % 1500) for i in range(2000)}
    rows = pack_examples(documents(texts).coalesce(1), tokenizer_file(), 1024, 64).collect()
    used = sum(r.length for r in rows)
    assert used / (1024 * len({r.sequence_id for r in rows})) > 0.97


def test_prompts_bear_no_loss(spark):
    # Made-up instruction data.
    df = spark.createDataFrame([(1, "Say hello to them", "hello"), (2, None, "hi")], "doc_id long, ask string, text string")
    rows = {r.doc_id: r for r in pack_examples(df, tokenizer_file(), prompt="ask").collect()}
    assert rows[1].loss_tokens < rows[1].length and rows[2].loss_tokens == rows[2].length
    assert pack_examples(df.where("false"), tokenizer_file()).count() == 0
