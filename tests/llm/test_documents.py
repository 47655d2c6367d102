"""Operators on documents against plain readings of what they promise, on small built rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import exact_dedup, fingerprints, language, licenses, mixing, near_dedup, packing
from ledgerflow.llm import repeated_text, token_files
from ledgerflow.llm.tokens import WordTokenizer

SCHEMA = "doc_id long, text string, lang string, source string, value string, key long, part int, bucket int"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def made_up_texts() -> list[str | None]:
    """Texts made up for the tests: copies, near copies, a shared passage, very short, odd and long ones."""
    pick = random.Random(3)
    words = ["".join(pick.choices("abcdeéfgh", k=pick.randint(1, 7))) for _ in range(400)]

    def prose(n):
        return " ".join(pick.choices(words, k=n)).capitalize() + "."

    base, passage = prose(120), prose(90)
    near = []
    for _ in range(12):
        copy = base.split(" ")
        copy[pick.randrange(len(copy))] = "changed"
        near.append(" ".join(copy))
    quoting = [f"{prose(pick.randint(5, 60))} {passage}\n{prose(10)}" for _ in range(8)]
    odd = [None, "", " \n\t", "one", "One", "a b c d", "A b c d", "!?", "<|endoftext|> it's", "zu " * 500, "x" * 5000]
    return [*odd, base, base.upper(), base, *near, *quoting, prose(9000), *(prose(pick.randint(1, 80)) for _ in range(30))]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return {7 * n + 3: text for n, text in enumerate(made_up_texts())}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(n, t, "en", [None, "b", "a", "c"][n % 4], "clash", 1, 2, 3) for n, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def test_exact_groups(docs, texts, nothing):
    groups = defaultdict(list)
    for n, text in texts.items():
        groups[lower(text)].append(n)
    expected = {
        (n, max(ids), len(ids), n == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for n in ids
    }
    assert set(map(tuple, exact_dedup.exact_groups(docs).collect())) == expected
    # Few different hashes and small buckets: collisions are told apart by their bytes.
    few = exact_dedup.exact_groups(docs, bucket_bytes=2000, key=lambda c: F.shiftleft(F.length(c).cast("long") % 4, 62))
    assert set(map(tuple, few.collect())) == expected
    assert exact_dedup.drop_exact_copies(docs).count() == len(groups)
    assert exact_dedup.exact_groups(nothing).count() == 0


def test_directory_splits_only_overfull_buckets():
    buckets = exact_dedup.directory({0: 50, 1: 1, 65535: 100}, 60)
    assert len(buckets) == 65536 and buckets == sorted(buckets)
    assert buckets[0] == buckets[1] and buckets[0] != buckets[65535]


def components_by_pairs(texts, percent) -> set[tuple[int, int, int]]:
    sets = {}
    for n, text in texts.items():
        words = words_of(text)
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)] or ([tuple(words)] if words else [])
        sets[n] = set(runs)
    component = {n: n for n in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {n: new if c == old else c for n, c in component.items()}
    return {(n, len(sets[n]), component[n]) for n in sets}


@pytest.mark.parametrize("percent", [80, 85])
def test_near_groups(docs, texts, percent):
    found = near_dedup.near_groups(docs, percent=percent).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == components_by_pairs(texts, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_families_that_quote_one_passage_are_not_paired(spark, monkeypatch):
    pick, pairs = random.Random(4), []
    passage, *own = ([f"{pick.getrandbits(30):x}" for _ in range(n)] for n in (80, 60, 60))
    rows = []
    for n in range(300):
        words = own[n % 2] + passage
        words[pick.randrange(60)] = f"edit{n}"
        rows.append((n, " ".join(words)))
    sharing = near_dedup.sharing_changes
    monkeypatch.setattr(near_dedup, "sharing_changes", lambda *args: pairs.append(sharing(*args)) or pairs[-1])
    found = near_dedup.near_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(n, n % 2) for n in range(300)}
    assert pairs[0].count() < 300


def test_near_groups_of_nothing(nothing):
    assert near_dedup.near_groups(nothing).count() == 0


@pytest.mark.parametrize("crowd", [10_000, 2])
def test_repeated_strings_are_removed(docs, texts, crowd, monkeypatch):
    monkeypatch.setattr(repeated_text, "CROWD", crowd)
    length, seen = 60, Counter()
    raw = {n: (t or "").encode() for n, t in texts.items()}
    for text in raw.values():
        seen.update(text[i : i + length] for i in range(len(text) - length + 1))
    expected = set()
    for n, text in raw.items():
        gone = bytearray(len(text) + 1)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, cut in zip(text, gone) if not cut)
        spans = len(re.findall(b"\1+", bytes(gone)))
        expected.add((n, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    found = repeated_text.without_repeats(docs, length).drop("kept").collect()
    assert set(map(tuple, found)) == expected


def test_mix_meets_targets(docs, texts, nothing):
    rows = mixing.mix_sources(docs).collect()
    sizes = {n: len(words_of(t)) for n, t in texts.items()}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    assert all(r.taken <= 3 * r["size"] for r in rows)
    by_source = defaultdict(list)
    for r in rows:
        by_source[[None, "b", "a", "c"][r.doc_id % 4]].append(r)
    for own in by_source.values():
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert own[0].target <= 3 * own[0].source_size
    assert sum(own[0].target for own in by_source.values()) == pytest.approx(sum(sizes.values()))
    # Below their caps, sources share by weight: a, b, c, null weigh 1, 2, 3, 1.
    shares = {s: own[0].target / w for (s, own), w in zip(sorted(by_source.items(), key=lambda x: (x[0] is None, x[0])), (1, 2, 3, 1))}
    level = max(shares.values())
    assert all(share == pytest.approx(level) or by_source[s][0].target == 3 * by_source[s][0].source_size for s, share in shares.items())
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(5)).collect())
    assert mixing.mix_sources(nothing).count() == 0


def test_documents_without_an_id_are_kept_like_others(spark):
    prose = [" ".join(f"{letter}{n}" for n in range(60)) for letter in "abcd"]
    rows = [(1, prose[0]), (None, prose[0]), (None, prose[1]), (None, prose[1]), (None, prose[2]), (-5, prose[3])]
    docs = spark.createDataFrame([(*row, "s") for row in rows], "doc_id long, text string, source string")
    left = Counter([(1, prose[0], "s"), (None, prose[1], "s"), (None, prose[2], "s"), (-5, prose[3], "s")])
    assert Counter(map(tuple, exact_dedup.drop_exact_copies(docs).collect())) == left
    assert Counter(map(tuple, near_dedup.drop_near_copies(docs).collect())) == left
    assert Counter(map(tuple, mixing.mixed_documents(docs).collect())) == Counter(map(tuple, docs.collect()))


def test_fingerprints_find_differing_parts(docs, texts, nothing):
    order = sorted(texts, reverse=True)
    found = {r.doc_id: r for r in fingerprints.edited_fingerprints(docs).collect()}
    assert len(found) == len(order)
    for n, after in zip(order, order[1:] + order[:1]):
        text, other = texts[n] or "", texts[after] or ""
        edited = text[: len(text) - len(text) // 3] + other[: len(text) // 3]
        assert found[n].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        for near, b in ((found[n].near_edited, edited), (found[n].near_next, other)):
            x, y = Counter(fingerprints.PART.findall(text)), Counter(fingerprints.PART.findall(b))
            total = x.total() + y.total()
            assert near == pytest.approx(2 * (x & y).total() / total if total else 1)
    assert len({r.fingerprint for r in found.values()}) == len({t or "" for t in texts.values()})
    assert fingerprints.edited_fingerprints(nothing).count() == 0


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizers")
def test_token_files_and_packing_hold_every_id(spark, docs, texts, nothing, scratch):
    from tokenizers import Tokenizer

    order = sorted(texts)
    encoded = Tokenizer.from_file(TOKENIZER).encode_batch([texts[n] or "" for n in order], add_special_tokens=False)
    ids = {n: [*e.ids, 1] for n, e in zip(order, encoded)}
    path = os.path.join(scratch, "ids")
    token_files.write_token_files(docs, path, TOKENIZER, end_id=1)
    expected, before = set(), 0
    for n in order:
        expected.add((n, before, len(ids[n]), zlib.crc32(np.array(ids[n], "<u4").tobytes())))
        before += len(ids[n])
    assert set(map(tuple, token_files.read_token_spans(spark, path).collect())) == expected

    pieces, filled = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, TOKENIZER, end_id=1, limits=(256, 256, 256)).collect():
        pieces[r.doc_id].append(r)
        filled[r.sequence_id].append((r.offset, r.length))
    for n, own in pieces.items():
        at = 0
        for r in sorted(own, key=lambda r: r.start):
            held = np.array(ids[n][r.start : r.start + r.length], "<u4")
            assert (r.start, r.ids_crc32, r.doc_tokens) == (at, zlib.crc32(held.tobytes()), len(ids[n]))
            at += r.length
        assert at == len(ids[n])
    for places in filled.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256 and at.bit_count() == 1
    assert set(pieces) == set(texts)
    assert packing.pack_documents(nothing, TOKENIZER, end_id=1).count() == 0


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizers")
def test_tokenizers_of_ended_tasks_leave_no_memory():
    def held_after_task(seed: int) -> float:
        pick = random.Random(seed)
        # Made-up words in Cyrillic letters, other ones for each task.
        words = ["".join(pick.choices("абвгдежзиклмнопрсту", k=8)) for _ in range(40_000)]
        WordTokenizer(TOKENIZER).encode(pa.array([" ".join(words)]), end_id=1)
        with open("/proc/self/statm") as sizes:
            return int(sizes.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6

    first, *_, last = [held_after_task(seed) for seed in range(6)]
    assert last - first < 30


def test_packed_examples_keep_all_limits(spark):
    pick = random.Random(1)
    rows = [(n, pick.randint(0, 90), pick.randint(1, 3), pick.randint(0, 40)) for n in range(700)] + [(700, 999, 1, None)]
    examples = spark.createDataFrame(rows, "example_id long, n_tokens long, n_segments long, n_loss long")
    sums = defaultdict(lambda: np.zeros(3))
    placed = packing.pack_examples(examples, (200, 8, 60)).collect()
    for r in placed:
        sums[r.sequence_id] += [x or 0 for x in rows[r.example_id][1:]]
    assert sorted(r.example_id for r in placed) == list(range(701))
    assert sum((total > (200, 8, 60)).any() for total in sums.values()) == 1


def test_languages_of_held_out_texts(spark, nothing):
    pick = random.Random(5)
    # Made-up languages: words of syllables that the other rarely uses.
    syllables = {"xa": ["ka", "ro", "mi", "tu", "the"], "xb": ["sch", "en", "eu", "ig", "the"]}
    rows = [
        (n, " ".join("".join(pick.choices(syllables[lang], k=3)) for _ in range(40)), lang)
        for n, lang in enumerate(["xa", "xb"] * 80)
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language.learn_languages(table.where("doc_id < 100"))
    odd = spark.createDataFrame([(900, None, None), (901, "12 !?", None), (902, "", None)], table.schema)
    found = language.identify_languages(table.where("doc_id >= 100").union(odd), models).collect()
    assert all(r.lang_pred == (r.lang or "und") and 0 <= r.score <= 1 for r in found)
    assert {r.doc_id for r in found if r.rejected} >= {900, 901, 902}
    assert language.keep_identified(nothing).count() == 0


def test_texts_in_unlabelled_languages_are_rejected(spark):
    pick = random.Random(6)
    # Made-up languages that share letters and some syllables; nothing is labelled "xc".
    syllables = {"xa": ["ka", "ro", "mi", "tu", "the"], "xb": ["sch", "en", "eu", "ig", "the"], "xc": ["mor", "it", "kes", "un", "the"]}
    rows = [
        (n, " ".join("".join(pick.choices(syllables[lang], k=3)) for _ in range(40)), lang)
        for n, lang in enumerate(["xa", "xb", "xc"] * 60)
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string, true_lang string")
    docs = table.withColumn("lang", F.expr("nullif(true_lang, 'xc')"))
    kept = Counter(r.true_lang for r in language.keep_identified(docs).collect())
    assert kept == {"xa": 60, "xb": 60}


def test_licenses_are_found_with_small_changes(spark):
    mit = licenses.TEMPLATES["MIT"].split()
    changed = " ".join([*mit[:50], "truly", *mit[50:90], *mit[92:]])
    rows = [(1, f"Some code.\n{changed} The end."), (2, "released under the mit license"), (3, " ".join(mit[:60])), (4, None), (5, "")]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(found) == {1, 2}
    assert (found[1].license, found[1].first_word, found[1].matched_words) == ("MIT", 2, len(mit) - 2)
    assert (found[2].license, found[2].first_word, found[2].last_word) == ("MIT statement", 0, 4)


def licenses_in(spark, texts: list[str]) -> list[set[str]]:
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [{r.license for r in found if r.doc_id == n} for n in range(len(texts))]


def test_every_license_text_is_told_from_the_others(spark):
    names = list(licenses.TEMPLATES)
    assert {"BSD-2-Clause", "BSD-3-Clause", "ISC", "MPL-2.0 text", "CC0-1.0 text", "Unlicense", "GPL-3.0 text"} <= set(names)
    found = licenses_in(spark, [f"Some words. {licenses.TEMPLATES[name]} And more." for name in names])
    assert found == [{name} for name in names]


def test_other_versions_and_variants_are_not_mistaken(spark):
    notice = licenses.TEMPLATES["GPL-3.0-or-later"]
    texts = {
        "This work is licensed under the GNU General Public License, version 2.": {"GPL-2.0 statement"},
        "This work is licensed under the GNU General Public License, version 1.": set(),
        "Licensed under the Apache License, Version 1.1.": {"Apache-1.1 statement"},
        "Licensed under the Apache License, Version 1.0.": set(),
        "Licensed under CC BY 3.0.": {"CC-BY-3.0 statement"},
        "Licensed under CC BY 1.0.": set(),
        notice.replace("version 3", "version 2"): {"GPL-2.0-or-later"},
        notice.replace("General", "Affero General"): {"AGPL-3.0-or-later"},
        notice.replace("version 3", "version 1"): set(),
        notice.replace("hope", "belief"): {"GPL-3.0-or-later"},
    }
    assert licenses_in(spark, list(texts)) == list(texts.values())
