"""Token alignment against a plain walk over both token lists. All texts are made up."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from learnlytics.llm.token_alignment import TokenizerFile, align, align_tokens, from_cells, product, transposed

from .test_text_operators import sentence, table


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    return [TokenizerFile.read(os.path.join(folder, f)) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    odd = [None, "", " ", "\n\n  x", "<|endoftext|> and </s><s> <unk>", "日本語のテキスト🙂🙂", "a▁b", "aaaa" * 300,
           "Überraschung, naïve café — déjà-vu", sentence(rng, 3000), "\x00 zero"]
    return odd + [sentence(rng, 30, words=12) for _ in range(20)] + odd[-3:]


def walk(text, sides):
    """Groups of ids that end at the same byte in both lists."""
    ids = [s[0]([text])[0] for s in sides] if text else [[], []]
    spelled = [[s[1][t] for t in found] for s, found in zip(sides, ids)]
    if not text or any(b"".join(s) != b" " + text.encode() for s in spelled):
        return [], ids
    ends = [np.cumsum([len(x) for x in s]).tolist() for s in spelled]
    groups, start = [], [0, 0]
    for end in sorted(set(ends[0]) & set(ends[1])):
        stop = [e.index(end) + 1 for e in ends]
        groups.append([found[a:b] for found, a, b in zip(ids, start, stop)])
        start = stop
    return groups, ids


@pytest.mark.parametrize("frequent", [1_000_000, 40])
def test_links_equal_a_plain_walk(spark, tokenizers, texts, frequent):
    sides = [t.encoder() for t in tokenizers]
    groups = {i: walk(t, sides)[0] for i, t in enumerate(texts)}
    links = {i: Counter((a, b) for x, y in g for a in x for b in y) for i, g in groups.items()}
    counts = Counter(pair for found in links.values() for pair in found)
    best = {a: max(n for (c, _), n in counts.items() if c == a) for a, _ in counts}
    got = align_tokens(table(spark, texts), *tokenizers, frequent=frequent).collect()
    assert len(got) == len(texts)
    for r in got:
        g, found = groups[r["doc_id"]], links[r["doc_id"]]
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in g)
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) == (
            sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), sum(found.values()))
        assert r["n_best"] == sum(n for (a, b), n in found.items() if counts[a, b] == best[a])
        assert r["count_sum"] == sum(n * counts[pair] for pair, n in found.items())
        assert r["groups_sha256"] == (hashlib.sha256(text.encode()).hexdigest() if g else "")


def test_overlaps_are_tokens_with_common_bytes(tokenizers):
    text = "Überraschung naïve café"
    found = align([text], *tokenizers)
    ends = [np.cumsum([len(t.encoder()[1][i]) for i in ids]) for t, ids in zip(tokenizers, found.ids)]
    spans = [list(zip([0, *e[:-1]], e)) for e in ends]
    want = {(i, j): min(b, d) - max(a, c) for i, (a, b) in enumerate(spans[0]) for j, (c, d) in enumerate(spans[1])
            if min(b, d) > max(a, c)}
    assert {(i, j): n for i, j, n in zip(*map(list, found.overlaps))} == want


def test_product_equals_dense_matrices(monkeypatch):
    monkeypatch.setattr("learnlytics.llm.token_alignment._PRODUCTS", 30)
    rng = np.random.default_rng(1)
    a, b = (from_cells(rng.integers(0, 20, 90), rng.integers(0, 15, 90), 20, 15) for _ in range(2))

    def dense(m, width):
        out = np.zeros((len(m.first) - 1, width), int)
        out[np.repeat(np.arange(len(out)), np.diff(m.first)), m.column] = m.value
        return out

    row, column, value = product(a, transposed(b, 15), 20)
    got = np.zeros((20, 20), int)
    got[row, column] = value
    assert (got == dense(a, 15) @ dense(b, 15).T).all() and (value > 0).all()


def test_tokens_are_those_of_the_tokenizer_itself(tokenizers, texts):
    from tokenizers import Tokenizer
    bpe = Tokenizer.from_str(tokenizers[0].data.decode())
    bpe.encode_special_tokens = True
    rng = random.Random(3)
    letters = "abcdeiou stnrTHE'.,;-0123456789\n\t\xa0éßñ日🙂"
    some = [t for t in texts if t] + ["".join(rng.choices(letters, k=200)) for _ in range(300)] + [" " * 1_200_000 + "x"]
    assert tokenizers[0].encoder()[0](some) == [bpe.encode(f" {t}", add_special_tokens=False).ids for t in some]


def test_empty_table(spark, tokenizers):
    assert align_tokens(table(spark, []), *tokenizers).collect() == []
