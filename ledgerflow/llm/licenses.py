"""License texts and notices in documents.

Templates and documents are cut into words, and runs of three words are
winnowed: of every few neighbouring runs the one with the smallest hash is a
fingerprint. Fingerprints that both share point to where a template may begin in
a document. There, the longest common subsequence says how many of the
template's words follow in order, and from which word to which. The phrases that
tell a license from similar ones must be there unchanged.
"""

from __future__ import annotations

import json
import pkgutil
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm.text import mix, text_slices, word_codes

#: Full texts, notices as their licenses ask for them, and short statements in common use.
KNOWN = json.loads(pkgutil.get_data("ledgerflow.llm", "license_texts.json"))
TEMPLATES = {name: known["text"] for name, known in KNOWN.items()}
#: Phrases of a template that tell its license from similar ones: name, variant and version.
TELLING = {name: known["telling"] for name, known in KNOWN.items()}

#: Words of a fingerprint, and neighbouring runs of which one is kept.
RUN, WINDOW = 3, 2
MATCHES = "doc_id long, license string, coverage double, matched_words int, first_word long, last_word long"


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all rows' words without the punctuation around them, and row offsets."""
    codes, words, offsets = word_codes(column)
    bare = (word.strip(b".,;:!?()[]<>\"'`*#/-") for word in words)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, bare), np.uint64, len(words))[codes], offsets


def winnowed(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of a sequence of word hashes and the words they start at."""
    runs = max(0, len(words) - RUN + 1)
    value = np.zeros(runs, np.uint64)
    for j in range(RUN):
        value = mix(value * np.uint64(0x9E3779B97F4A7C15) + words[j : j + runs])
    if runs < WINDOW:
        return value, np.arange(runs)
    windows = np.lib.stride_tricks.sliding_window_view(value, WINDOW)
    places = np.unique(np.arange(len(windows)) + windows.argmin(axis=1))
    return value[places], places


def places_of(words: list[int]) -> dict[int, int]:
    """For each word a number whose bits are set at the word's places."""
    found: dict[int, int] = {}
    for place, word in enumerate(words):
        found[word] = found.get(word, 0) | 1 << place
    return found


def in_order(places: dict[int, int], size: int, words: list[int]) -> tuple[int, int]:
    """How many of a template's ``size`` words follow in order in ``words``, and the first place where all of them have.

    The bits still set say which template words the longest common subsequence lacks (Hyyrö's algorithm).
    """
    everything = (1 << size) - 1
    lacking, count, last = everything, 0, 0
    for j, word in enumerate(words):
        if met := lacking & places.get(word, 0):
            lacking = ((lacking + met) | (lacking - met)) & everything
            if size - lacking.bit_count() > count:
                count, last = count + 1, j
    return count, last


class Template:
    """A template's words, ready to be found in documents."""

    def __init__(self, words: np.ndarray, telling: list[np.ndarray]):
        self.words, self.size = words, len(words)
        self.telling = [phrase.tolist() for phrase in telling]
        self.counts = Counter(words.tolist())
        self.places: tuple[dict[int, int], dict[int, int]] | None = None

    def aligned(self, words: np.ndarray, start: int, band: int, least: float) -> tuple[int, int, int] | None:
        """Number, first and last place of the template's words that follow in order around ``start``.

        None where they are fewer than ``least`` of them or a telling phrase is missing.
        """
        begin = max(0, start - band)
        near = words[begin : max(0, start + self.size + band)].tolist()
        needed = least * self.size
        if len(near) < needed or (self.counts & Counter(near)).total() < needed:
            return None
        if not self.places:
            held = self.words.tolist()
            self.places = places_of(held), places_of(held[::-1])
        count, last = in_order(self.places[0], self.size, near)
        if count < needed:
            return None
        first = last - in_order(self.places[1], self.size, near[last::-1])[1]
        found = near[first : last + 1]
        for phrase in self.telling:
            if not any(found[j : j + len(phrase)] == phrase for j, word in enumerate(found) if word == phrase[0]):
                return None
        return count, begin + first, begin + last


def scan_licenses(
    docs: DataFrame,
    templates: dict[str, str] | None = None,
    least: float = 0.8,
    telling: dict[str, list[str]] | None = None,
) -> DataFrame:
    """Where documents hold templates: one row per place at which ``least`` of one's words are found.

    A template's phrases in ``telling`` must be among them, each in one piece.
    Without ``templates``, ``TEMPLATES`` and ``TELLING`` are looked for.

    ``coverage`` is the share of the template's words, ``first_word`` and
    ``last_word`` their place among the document's words, counted from 0. Of
    overlapping matches the one with most words stays, of equal ones the best
    covered. Case and punctuation around words don't matter. Null and empty
    texts have no rows; rows with the same ``doc_id`` are scanned each; further
    columns are left out.
    """
    if templates is None:
        templates, telling = TEMPLATES, TELLING
    names = list(templates)

    def hashed(texts: list[str]) -> list[np.ndarray]:
        words, ends = word_hashes(pa.array(texts, pa.string()))
        return [words[a:b] for a, b in zip(ends, ends[1:])]

    known = [Template(words, hashed((telling or {}).get(name, []))) for name, words in zip(names, hashed(list(templates.values())))]
    entries = [(int(f), t, int(p)) for t, held in enumerate(known) for f, p in zip(*winnowed(held.words), strict=True)]
    index: dict[int, list[tuple[int, int]]] = {}
    for fingerprint, template, place in entries:
        index.setdefault(fingerprint, []).append((template, place))
    fingerprints = np.array(sorted(index), np.uint64)

    def matches(held: np.ndarray, hits: list[tuple[int, int]]):
        """Aligned templates of one document; hits are (fingerprint, place)."""
        begins: dict[int, list[int]] = {}
        for fingerprint, place in hits:
            for template, inner in index[fingerprint]:
                begins.setdefault(template, []).append(place - inner)
        found = []
        for template, starts in begins.items():
            size, reached = known[template].size, None
            band = 2 + size // 10
            for start in sorted(starts):
                # Hits within a band of each other belong to one alignment.
                if reached is None or start > reached + band:
                    reached = start
                    if match := known[template].aligned(held, start, band, least):
                        count, first, last = match
                        found.append((count, count / size, template, first, last))
        kept = []
        for match in sorted(found, reverse=True):
            if all(match[4] < other[3] or match[3] > other[4] for other in kept):
                kept.append(match)
        return kept

    def scan(batches):
        for batch in text_slices(batches):
            words, offsets = word_hashes(batch.column("text"))
            values, places = winnowed(words)
            at = np.minimum(np.searchsorted(fingerprints, values), len(fingerprints) - 1)
            hit = fingerprints[at] == values if len(fingerprints) else np.zeros(0, bool)
            by_row: dict[int, list] = {}
            rows = np.searchsorted(offsets, places[hit], "right") - 1
            for row, value, place in zip(rows.tolist(), values[hit].tolist(), places[hit].tolist()):
                by_row.setdefault(row, []).append((value, place - int(offsets[row])))
            ids = batch.column("doc_id")
            found = [
                (ids[row].as_py(), names[template], coverage, count, first, last)
                for row, hits in by_row.items()
                for count, coverage, template, first, last in matches(words[offsets[row] : offsets[row + 1]], hits)
            ]
            if found:
                kinds = (pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int64(), pa.int64())
                arrays = [pa.array(c, kind) for c, kind in zip(zip(*found, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, [c.split()[0] for c in MATCHES.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(scan, MATCHES)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License texts and notices in a folder's ``documents``."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
