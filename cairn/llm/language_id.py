"""Language identification: known words first, character n-grams for the rest.

A word that is frequent enough in some language is scored by its log frequency
in each. An unseen word is spelled out: each character is predicted from the two
before it, from one if that trigram is unknown, or else from none.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.common import saved
from cairn.session import ship_package

#: Least share of a language's words that makes a word known: at most 1 / KNOWN_SHARE words a language.
KNOWN_SHARE = 1e-5
UNKNOWN = "und"
_WORD = re.compile(r"[^\W\d_]+")
_HELD_WORDS = 500_000
#: Log of the factor for each step to a shorter n-gram.
_BACKOFF = np.log(0.4)


def _symbols() -> np.ndarray:
    """Characters in 64 classes: 0 between words, a-z, and the others spread over the rest."""
    table = 27 + np.arange(1 << 16) * 2654435761 % 4093 % 37
    table[ord("a"):ord("z") + 1] = np.arange(1, 27)
    table[ord(" ")] = 0
    return table


_SYMBOLS = _symbols()


def trigrams(words: list[str]) -> np.ndarray:
    """Numbers of all trigrams of the words, each with two blanks before it and one after."""
    points = np.frombuffer(("  " + "  ".join(words) + "  ").encode("utf-32-le", "surrogatepass"), "<u4") & 0xFFFF
    s = _SYMBOLS[points]
    codes = s[:-2] << 12 | s[1:-1] << 6 | s[2:]
    return codes[(s[1:-1] > 0) | (s[2:] > 0)]


@dataclass
class LanguageModel:
    languages: list[str]
    words: dict[str, int]
    #: Log frequency of each known word, and log probability of each trigram's last character; by language.
    word_scores: np.ndarray
    trigram_scores: np.ndarray

    def score(self, text: str) -> np.ndarray | None:
        """Log likelihood of a text by language; None for a text without letters."""
        found = _WORD.findall(text.lower())
        if not found or not any(map(str.isalpha, text)):
            return None
        known = [i for i in map(self.words.get, found) if i is not None]
        total = self.word_scores[known].sum(0)
        if len(known) < len(found):
            unseen = [w for w in found if w not in self.words]
            total = total + self.trigram_scores[trigrams(unseen)].sum(0)
        return total


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Count all words of ``docs(text, lang)`` whose ``lang`` is not null.

    Words are counted over all rows. N-grams are counted over different words,
    as those are what unseen words resemble.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = {}

        def release() -> Iterator[pa.RecordBatch]:
            for lang, words in held.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(pa.scalar(lang), len(words)), pa.array(list(words), pa.string()),
                     pa.array(list(words.values()), pa.int64())], ["lang", "word", "n"])
            held.clear()

        for batch in batches:
            for text, lang in zip(batch[0], batch[1].to_pylist()):
                held.setdefault(lang, Counter()).update(_WORD.findall(text.as_py().lower()))
            if sum(map(len, held.values())) > _HELD_WORDS:
                yield from release()
        yield from release()

    counted = docs.select("text", "lang").dropna().mapInArrow(count, "lang string, word string, n long")
    words = saved(counted.groupBy("lang", "word").agg(F.sum("n").alias("n")), "word-counts")
    totals = dict(words.groupBy("lang").agg(F.sum("n")).collect())  # one row a language
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], {}, np.zeros((0, 0)), np.zeros((1 << 18, 0)))
    least = F.create_map(*(F.lit(x) for k, n in totals.items() for x in (k, KNOWN_SHARE * n)))
    frequent = words.filter(F.col("n") >= least[F.col("lang")]).select("word").distinct()
    rows = words.join(frequent, "word").toArrow()  # bounded by KNOWN_SHARE

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((len(languages), 1 << 18), np.int64)
        for batch in batches:
            lang = np.array(batch[0].to_pylist())
            for i in range(len(languages)):
                own = batch[1].filter(pa.array(lang == languages[i])).to_pylist()
                if own:
                    seen[i] += np.bincount(trigrams(own), minlength=1 << 18)
        lang_no, code = np.nonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(lang_no), pa.array(code), pa.array(seen[lang_no, code])],
                                         ["lang_no", "code", "n"])

    spelled = (words.select("lang", "word").mapInArrow(spell, "lang_no long, code long, n long")
               .groupBy("lang_no", "code").agg(F.sum("n").alias("n")).toArrow())  # at most 2^18 rows a language
    grams = np.zeros((1 << 18, len(languages)))
    grams[spelled["code"].to_numpy(), spelled["lang_no"].to_numpy()] = spelled["n"].to_numpy()

    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(rows["word"].to_pylist()))}
    size = np.array([totals[k] for k in languages], float)
    scores = np.full((len(vocabulary), len(languages)), 0.1)
    number = {k: i for i, k in enumerate(languages)}
    scores[[vocabulary[w] for w in rows["word"].to_pylist()], [number[k] for k in rows["lang"].to_pylist()]] = rows["n"].to_numpy()
    return LanguageModel(languages, vocabulary, np.log(scores / size), _backed_off(grams))


def _backed_off(grams: np.ndarray) -> np.ndarray:
    """Log probability of each trigram's last character after the longest known context."""
    n = grams.shape[1]
    by_place = grams.reshape(64, 64, 64, n)
    pairs, singles = by_place.sum(0), by_place.sum((0, 1))
    one = np.log((singles + 0.5) / (singles.sum(0) + 32))[None, None]
    two = np.where(pairs > 0, np.log(np.maximum(pairs, 1) / np.maximum(pairs.sum(1, keepdims=True), 1)), one[0] + _BACKOFF)[None]
    context = np.maximum(by_place.sum(2, keepdims=True), 1)
    return np.where(by_place > 0, np.log(np.maximum(by_place, 1) / context), two + _BACKOFF).reshape(-1, n)


def identify_language(docs: DataFrame, model: LanguageModel, column: str = "language") -> DataFrame:
    """Every row of ``docs`` with a struct ``column`` (lang, score).

    ``score`` is the probability of the language among the learned ones, all
    equally likely beforehand. A null text, one without a letter, and any text
    when no language was learned give ``und`` with score 0. A column that
    already has the name is replaced; others stay as they are.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fitted = shared.value
        for texts in batches:
            rows = []
            for text in texts:
                likely = fitted.score(text.as_py() or "") if fitted.languages else None
                if likely is None:
                    rows.append((UNKNOWN, 0.0))
                else:
                    best = int(likely.argmax())
                    rows.append((fitted.languages[best], float(1 / np.exp(likely - likely[best]).sum())))
            yield pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.string()),
                                              pa.array([r[1] for r in rows], pa.float64())], ["lang", "score"])

    return docs.withColumn(column, F.arrow_udf(identify, "lang string, score double")("text"))
