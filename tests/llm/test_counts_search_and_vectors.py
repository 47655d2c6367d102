"""Token counts, ranked search and whitening against plain readings of what they promise, on small built rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from ledgerflow.llm import ranked_search, token_counts, whitening

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
SCHEMA = "doc_id long, text string, n long, m int, content string, term int, rank int"


def made_up_texts() -> list[str | None]:
    """Texts made up for the tests: many lengths, repeated and shared ones, null, empty and odd ones."""
    pick = random.Random(8)
    words = ["".join(pick.choices("abcdeéß9", k=pick.randint(1, 4))) for _ in range(90)]
    prose = [" ".join(pick.choices(words, k=pick.randint(1, 70))) for _ in range(120)]
    odd = [None, "", " \n", "!?", "<s>a</s>", "A-b_c", "É é", "a\tb  c\n\n", prose[0], prose[0].upper(), "zu " * 3000]
    return [*odd, *prose, " ".join(pick.choices(words, k=20_000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n if n != 7 else None, t, 1, 2, "clash", 3, 4) for n, t in enumerate(made_up_texts())]
    # A repeated row.
    return spark.createDataFrame([*rows, rows[20]], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.skipif(not os.path.exists(os.path.join(TOKENIZERS, "piece_bpe_32k.model")), reason="TOKENIZER_DIR names no tokenizers")
@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_token_counts_with_and_without_cache(spark, docs, nothing, scratch, name):
    path, cache = os.path.join(TOKENIZERS, name), os.path.join(scratch, "counts")
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        encode = SentencePieceProcessor(model_file=path).encode
    else:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)

        def encode(text):
            return tokenizer.encode(text, add_special_tokens=False).ids

    expected = Counter()
    for row in docs.collect():
        n = len(encode(row.text or ""))
        expected[row.doc_id, len((row.text or "").encode()), n, n > 100] += 1
    some = docs.where("doc_id < 60")
    assert token_counts.count_tokens(some, path, cache, limit=100).count() == some.count()
    for _ in range(2):
        assert Counter(map(tuple, token_counts.count_tokens(docs, path, cache, limit=100).collect())) == expected
    stored = spark.read.parquet(cache)
    assert stored.count() == len({row.text or "" for row in docs.collect()})
    # Counts come from the cache alone once all texts are in it.
    changed = os.path.join(scratch, "changed")
    stored.withColumn("n_tokens", stored.n_tokens + 1000).write.partitionBy("tokenizer").parquet(changed)
    assert {r.n_tokens for r in token_counts.count_tokens(docs, path, changed).collect()} == {n + 1000 for _, _, n, _ in expected}
    assert token_counts.count_tokens(nothing, path, cache).count() == 0


def terms_of(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def ranking(docs: list, items: list, top: int) -> list[tuple]:
    held = [(n, Counter(terms_of(text))) for n, text in docs if terms_of(text)]
    total, length = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    rows = []
    for item, text in items:
        scored = []
        for n, counts in held:
            m, score = 100 - 50 + 50 * counts.total() * total // length, 0
            for t in set(terms_of(text)) & set(counts):
                weight = math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1)))
                score += weight * (1_000_000_000 * counts[t] // (1000 * counts[t] + 20 * m))
            if score > 0:
                scored.append((-score, math.inf if n is None else n))
        for rank, (score, n) in enumerate(sorted(scored)[:top], 1):
            rows.append((item, rank, None if n == math.inf else n, -score))
    return rows


@pytest.mark.parametrize("item_bytes", [1 << 20, 40])
def test_ranked_search_equals_scoring_every_document(spark, docs, nothing, item_bytes, monkeypatch):
    monkeypatch.setattr(ranked_search, "ITEM_BYTES", item_bytes)
    texts = [r.text for r in docs.select("text").collect()]
    items = [(1, texts[5]), (2, "a b É"), (3, None), (4, ""), (5, "?!"), (6, "nowhere"), (7, texts[30]), (7, texts[31]), (8, "zu zu A")]
    table = spark.createDataFrame([*items, items[1]], "item_id long, text string")
    expected = ranking([(r.doc_id, r.text) for r in docs.collect()], items, 12)
    found = ranked_search.search_documents(docs, table, top=12).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert ranked_search.search_documents(nothing, table).count() == 0
    assert ranked_search.search_documents(docs, table.where("false")).count() == 0


def vectors(spark, rows: list):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, n long, x int, component string")


def test_whitening_equals_exact_covariances(spark):
    pick = np.random.default_rng(4)
    made = pick.normal(size=(300, 6)).astype(np.float32) @ pick.normal(size=(6, 6)).astype(np.float32) + 3
    rows = [(n, v.tolist(), 1, 2, "clash") for n, v in enumerate(made)]
    rows += [(900 + n, rows[0][1], 1, 2, "copy") for n in range(40)]
    odd = [None, [None] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] + [0.0] * 5, [math.inf] + [0.0] * 5, [], [1.0, 2.0]]
    found = whitening.whiten(vectors(spark, rows + [(2000 + n, v, 1, 2, "odd") for n, v in enumerate(odd)])).collect()
    x = {r[0]: [math.floor(256 * c) for c in r[1]] for r in rows}
    fit = [list(v) for v in {tuple(v) for v in x.values()}]
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    exact = [[sum((n * v[i] - sums[i]) * (n * v[j] - sums[j]) for v in fit) for j in range(6)] for i in range(6)]
    exact = np.array([[float(Fraction(c, n**3)) for c in row] for row in exact])
    values, directions = np.linalg.eigh(exact)
    assert sorted((r.vec_id, r.component) for r in found) == sorted((v, k) for v in x for k in range(1, 5))
    signs = {}
    for r in found:
        direction, value = directions[:, -r.component], values[-r.component]
        place = (np.array(x[r.vec_id]) - np.array(sums) / n) @ direction / math.sqrt(value)
        sign = signs.setdefault(r.component, np.sign(place * r.whitened))
        assert (r.n, r.deviation) == (n, sum((n * a - s) ** 2 for a, s in zip(x[r.vec_id], sums)))
        assert r.whitened == pytest.approx(sign * place, abs=1e-9)
        assert r.explained == pytest.approx(value / np.trace(exact), rel=1e-9)
        assert r.identity_error < 1e-9


def test_whitening_of_few_and_equal_vectors(spark):
    assert whitening.whiten(vectors(spark, [])).count() == 0
    assert whitening.whiten(vectors(spark, [(1, None, 1, 1, "")])).count() == 0
    alone = whitening.whiten(vectors(spark, [(1, [0.5, 0.25], 1, 1, ""), (2, [0.5, 0.25], 1, 1, "")])).collect()
    assert sorted(map(tuple, alone)) == [(v, k, 1, 0, None, None, None) for v in (1, 2) for k in (1, 2)]
    line = whitening.whiten(vectors(spark, [(1, [0.5, 0.25], 1, 1, ""), (2, [1.5, 1.25], 1, 1, "")])).collect()
    assert {(r.component, r.whitened and round(abs(r.whitened), 9), r.explained) for r in line} == {(1, 1.0, 1.0), (2, None, 0.0)}
    # Too far from each other for 64-bit sums of squares.
    far = whitening.whiten(vectors(spark, [(1, [1e9, 0.0], 1, 1, ""), (2, [-1e9, 0.0], 1, 1, "")])).collect()
    assert {(r.component, r.deviation) for r in far} == {(1, None), (2, None)}
    assert {round(abs(r.whitened), 9) for r in far if r.component == 1} == {1.0}
