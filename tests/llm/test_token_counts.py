import os
import random

import pytest
from tokenizers import Tokenizer

from wayfarer.llm.token_counts import _Counter, read_vocabulary, token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def expected():
    t = Tokenizer.from_file(PATH)
    return lambda texts: [len(e.ids) for e in t.encode_batch([x or "" for x in texts], add_special_tokens=False)]


def test_equals_the_tokenizer_on_odd_texts(expected):
    r = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEF'0123,.!\n\t  éßñ"
    odd = [chr(c) for c in (*range(0x20), *range(0x7F, 0xA2), 0x130, 0x3A3, 0x1680, 0x180E, *range(0x2000, 0x2010), 0x2028, 0x202F, 0x3000, 0xFEFF, 0x301, 0x1F600, 0x4E2D, 0x660, 0x216B)]
    texts = ["", " ", "aaaaaaaa", "a" * 5000, "haha" * 300, "ΟΔΟΣ ΟΔΟΣ.", "it's we'll 'S", "étude", "<|endoftext|>", "a<|endoftext|>b <|startoftext|><|endoftext", "<|ENDOFTEXT|>"]
    texts += ["".join(r.choices(letters, k=r.choice([3, 30, 300]))) for _ in range(1500)]
    texts += ["".join(r.choice(odd) if r.random() < 0.4 else r.choice(letters) for _ in range(30)) for _ in range(3000)]
    got = _Counter(read_vocabulary(PATH)).count(texts)
    wrong = [(t, a, b) for t, a, b in zip(texts, got, expected(texts), strict=True) if a != b]
    assert not wrong, (len(wrong), wrong[:5])


def test_table(spark, expected):
    rows = [(1, "Some words, twice twice."), (2, None), (3, ""), (None, "é"), (1, "Some words, twice twice.")]
    got = token_counts(spark.createDataFrame([(*x, "n") for x in rows], "doc_id long, text string, n_tokens string"), read_vocabulary()).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(i, len((t or "").encode()), n) for (i, t), n in zip(rows, expected([t for _, t in rows]), strict=True)], key=str)
    assert token_counts(spark.createDataFrame([], "doc_id long, text string"), read_vocabulary()).collect() == []


def test_long_words_equal_the_tokenizer(expected):
    r = random.Random(8)
    alphabets = ["a", "ab", "thes", "abcdefghijklmnopqrstuvwxyz", "aé中"]
    texts = ["".join(r.choices(a, k=r.choice([480, 501, 900, 4000]))) for a in alphabets for _ in range(30)]
    texts += ["".join(r.choices(alphabets[3], k=300_000)), "haha" * 100_000]
    assert _Counter(read_vocabulary(PATH)).count(texts) == expected(texts)
