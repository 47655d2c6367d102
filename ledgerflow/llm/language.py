"""Language of texts by character language models.

Each language has an interpolated Kneser-Ney model of the characters of its
words. The models lie together in sorted arrays of n-gram hashes with one column
per language. A text has the language whose model gives it the lowest
cross-entropy per character, and is rejected where even that is well above what
texts of this language reach that the model has not learned from.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.llm.text import mix, text_slices, word_codes

ORDER = 4
DISCOUNT = 0.75
#: Labelled texts that each language's model learns from; a seeded sample is taken of more.
LEARNED_TEXTS = 500
#: Characters after which a text gives no more certainty about its language.
EVIDENCE = 100
#: Deviations of a language's own texts by which a text may lie above their mean. It is wide because
#: lists, names and quotes set single texts apart; texts of other languages lie further off still.
MARGIN = 8
#: Texts of each language that set its limit, at least; up to half of a rare language's texts.
LEAST_CHECKED = 5
NO_LETTER = "und"
PREDICTED = "lang_pred string, score double, entropy double, rejected boolean"


def letters(word: bytes) -> str:
    """A word's letters, lower-cased."""
    text = word.decode(errors="ignore").lower()
    return text if text.isalpha() else "".join(filter(str.isalpha, text))


def gram_hashes(codes: np.ndarray) -> list[np.ndarray]:
    """For n = 1, 2, ... ORDER the hash of the n characters that end at each position."""
    code = mix(codes.astype(np.uint64) + np.uint64(1))
    found = [code]
    for _ in range(ORDER - 1):
        before = np.concatenate([np.zeros(1, np.uint64), found[-1][:-1]])
        found.append(mix(before * np.uint64(0x9E3779B97F4A7C15) + code))
    return found


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@dataclass
class CharacterModels:
    """Log-probabilities of n-grams and weights of contexts, by sorted hash, for all languages."""

    languages: list[str]
    grams: np.ndarray
    logs: np.ndarray
    contexts: np.ndarray
    weights: np.ndarray
    floor: float
    limits: np.ndarray | None = None
    spread: float = 0.0

    @staticmethod
    def find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Where each wanted hash lies in the sorted keys; -1 where it doesn't."""
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, at, -1)

    def of_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Log-probability of each word's letters and end under each language, and their number."""
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
        hashes = gram_hashes(code_points(" " + "  ".join(words) + " "))
        begins = np.cumsum(lengths) - lengths
        word = np.repeat(np.arange(len(words)), lengths)
        inner = np.arange(len(word)) - begins[word]
        at = np.flatnonzero(inner)
        order = np.minimum(inner[at] + 1, ORDER)
        total, open_ = np.zeros((len(at), len(self.languages))), np.arange(len(at))
        for n in range(ORDER, 0, -1):
            now = open_[order[open_] >= n]
            place = self.find(self.grams, hashes[n - 1][at[now]])
            known = place >= 0
            total[now[known]] += self.logs[place[known]]
            missing = now[~known]
            if n > 1:
                context = self.find(self.contexts, hashes[n - 2][at[missing] - 1])
                total[missing[context >= 0]] += self.weights[context[context >= 0]]
            else:
                total[missing] += self.floor
            open_ = np.concatenate([open_[order[open_] < n], missing])
        sums = np.add.reduceat(total, np.cumsum(lengths - 1) - lengths + 1) if len(words) else total
        return sums, lengths - 1

    def entropies(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each row under each language, and its characters."""
        codes, pieces, offsets = word_codes(column)
        words = [letters(piece) for piece in pieces]
        sums, counts = self.of_words(words)
        counts = np.where(np.fromiter(map(bool, words), bool, len(words)), counts, 0)
        row = np.repeat(np.arange(len(column)), np.diff(offsets))
        size = np.bincount(row, counts[codes], len(column))
        sums = sums * (counts > 0)[:, None]
        held = [np.bincount(row, sums[codes, k], len(column)) for k in range(len(self.languages))]
        return -np.stack(held, axis=1) / np.maximum(size, 1)[:, None], size

    def predict(self, column: pa.Array) -> pa.RecordBatch:
        """The columns of ``PREDICTED`` for each row."""
        if not self.languages:
            codes, pieces, offsets = word_codes(column)
            lettered = np.append(0, np.cumsum(np.array([bool(letters(p)) for p in pieces], int)[codes]))
            return self._columns([NO_LETTER] * len(column), 0.0, 0.0, lettered[offsets[1:]] == lettered[offsets[:-1]])
        entropy, size = self.entropies(column)
        best = entropy.argmin(axis=1)
        lowest = entropy[np.arange(len(best)), best]
        evidence = np.minimum(size, EVIDENCE)[:, None]
        score = 1 / np.exp(-(entropy - lowest[:, None]) * evidence).sum(axis=1)
        none = size == 0
        limit = self.limits[best] + MARGIN * self.spread / np.sqrt(np.clip(size, 1, EVIDENCE))
        names = [NO_LETTER if n else self.languages[b] for n, b in zip(none, best, strict=True)]
        return self._columns(names, np.where(none, 0.0, score), lowest, none | (lowest > limit))

    def _columns(self, names: list[str], score, entropy, rejected: np.ndarray) -> pa.RecordBatch:
        numbers = (pa.array(np.broadcast_to(x, len(names)).astype(float)) for x in (score, entropy))
        columns = [pa.array(names, pa.string()), *numbers, pa.array(rejected)]
        return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in PREDICTED.split(", ")])


def kneser_ney(counts: dict[str, Counter]) -> CharacterModels:
    """Models from each language's counts of ORDER-grams and of shorter ones at word starts."""
    languages, tables = sorted(counts), []
    for language in languages:
        seen = dict(counts[language])
        for n in range(ORDER, 1, -1):
            # A shorter gram counts once for each different character seen before it.
            for gram in {g for g in seen if len(g) == n}:
                seen[gram[1:]] = seen.get(gram[1:], 0) + 1
        total, kinds = Counter(), Counter()
        for gram, count in seen.items():
            total[gram[:-1]] += count
            kinds[gram[:-1]] += 1
        tables.append((seen, total, kinds))
    characters = 1 + len({gram for seen, _, _ in tables for gram in seen if len(gram) == 1})

    def chance(gram: str, k: int, known: dict) -> float:
        if not gram:
            return 1 / characters
        if gram not in known:
            seen, total, kinds = tables[k]
            lower, context = chance(gram[1:], k, known), gram[:-1]
            own = max(seen.get(gram, 0) - DISCOUNT, 0) + DISCOUNT * kinds[context] * lower
            known[gram] = own / total[context] if total[context] else lower
        return known[gram]

    grams = sorted({gram for seen, _, _ in tables for gram in seen})
    contexts = sorted({context for _, total, _ in tables for context in total if context})
    known: list[dict] = [{} for _ in languages]
    logs = np.log([[chance(gram, k, known[k]) for k in range(len(languages))] for gram in grams])
    weights = np.log([[DISCOUNT * kinds[c] / total[c] if total[c] else 1 for _, total, kinds in tables] for c in contexts])
    gram_keys, context_keys = (
        np.array([gram_hashes(code_points(g))[len(g) - 1][-1] for g in texts], np.uint64) for texts in (grams, contexts)
    )
    a, b = gram_keys.argsort(), context_keys.argsort()
    return CharacterModels(languages, gram_keys[a], logs[a], context_keys[b], weights[b], -np.log(characters))


def learn_languages(labelled: DataFrame, texts: int = LEARNED_TEXTS, seed: int = 5) -> CharacterModels:
    """Models of the languages of ``lang``, from ``text``; rows without either are passed over.

    At most about ``texts`` rows per language are learned from. Others, a tenth
    as many, set the limit of rejection; a language with too few rows to keep one
    back has none. Without a labelled row there are no models.
    """
    labelled = labelled.select("text", "lang").where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return CharacterModels([], *[np.zeros(0)] * 4, 0.0)

    def count(batches):
        grams = defaultdict(Counter)
        for batch in text_slices(batches):
            for language in set(batch.column("lang").to_pylist()):
                rows = batch.filter(pc.equal(batch.column("lang"), language))
                codes, pieces, _ = word_codes(rows.column("text"))
                for piece, n in zip(pieces, np.bincount(codes, minlength=len(pieces)).tolist(), strict=True):
                    if word := letters(piece):
                        padded = f" {word} "
                        for end in range(2, len(padded) + 1):
                            grams[language][padded[max(0, end - ORDER) : end]] += n
        rows = [(language, gram, n) for language, found in grams.items() for gram, n in found.items()]
        columns = zip(*rows, strict=True) if rows else ((), (), ())
        kinds = (pa.string(), pa.string(), pa.int64())
        arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)]
        yield pa.RecordBatch.from_arrays(arrays, ["lang", "gram", "n"])

    # Each text draws a number; the lowest draws of a language are kept back, the next ones learned from.
    kept_back = {k: min(0.5, max(LEAST_CHECKED / n, texts / n / 10)) if n > 1 else 0.0 for k, n in sizes.items()}
    learned = {k: kept_back[k] + texts / n for k, n in sizes.items()}
    below, up_to = (F.create_map(*[F.lit(x) for pair in ends.items() for x in pair])[F.col("lang")] for ends in (kept_back, learned))
    drawn = labelled.withColumn("draw", F.rand(seed))
    counted = drawn.where((F.col("draw") >= below) & (F.col("draw") < up_to)).select("text", "lang")
    counted = counted.mapInArrow(count, "lang string, gram string, n long")
    counts: dict[str, Counter] = {language: Counter() for language in sizes}
    for row in counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).collect():
        counts[row["lang"]][row["gram"]] = row["n"]
    models = kneser_ney(counts)

    def measure(batches):
        for batch in text_slices(batches):
            entropy, size = models.entropies(batch.column("text"))
            columns = [batch.column("lang"), pa.array(list(entropy)), pa.array(size)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "entropy", "size"])

    checked = drawn.where(F.col("draw") < below).select("text", "lang")
    rows = checked.mapInArrow(measure, "lang string, entropy array<double>, size double").where("size > 0").collect()
    own, spread = defaultdict(list), [0.0]
    for row in rows:
        # Texts that are more like another language may be labelled wrongly.
        best = int(np.argmin(row["entropy"]))
        if models.languages[best] == row["lang"]:
            own[row["lang"]].append((row["entropy"][best], min(row["size"], EVIDENCE)))
    means = {language: np.average([e for e, _ in found], weights=[n for _, n in found]) for language, found in own.items()}
    spread += [(e - means[language]) ** 2 * n for language, found in own.items() for e, n in found]
    models.limits = np.array([means.get(k, np.inf) for k in models.languages])
    models.spread = float(np.sqrt(np.mean(spread)))
    return models


def identify_languages(docs: DataFrame, models: CharacterModels) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1), ``entropy`` and ``rejected``.

    Only ``text`` is looked at, whole. Without models every text is ``und``. Null and letterless texts are rejected as
    ``und`` with a score of 0. Columns of ``docs`` with the new names are replaced.
    """
    new = [c.split()[0] for c in PREDICTED.split(", ")]
    docs = docs.drop(*new)
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def predict(batches):
        for batch in text_slices(batches):
            found = shared.value.predict(batch.column("text"))
            yield pa.RecordBatch.from_arrays([*batch.columns, *found.columns], [*batch.schema.names, *found.schema.names])

    schema = StructType([*docs.schema.fields, *StructType.fromDDL(PREDICTED).fields])
    return docs.mapInArrow(predict, schema)


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose text is like one of the languages that ``lang`` names."""
    found = identify_languages(docs, learn_languages(docs))
    return found.where(~F.col("rejected")).select(docs.columns)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of a folder's ``documents``, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    models = learn_languages(docs.where(~held_out))
    predicted = identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), models)
    return predicted.select("doc_id", "held_out", "lang_pred", "score", "rejected", "entropy")
