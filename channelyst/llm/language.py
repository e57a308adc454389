"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts with the counts of what follows them.  A byte
seen after the longest context is coded by its share there; an unseen one costs an escape
and is coded after the shorter context, among the bytes not yet ruled out.  The language
that codes a text shortest wins.

Contexts are up to ``LONGEST`` bytes long.  A longer one is kept only where the texts learned
from hold it often enough, and the most frequent ones come first until the model is full.  Once
learned, the statistics stay frozen, so the code length of a byte depends on its longest
kept context alone and the trees flatten into tables.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelyst.llm.texts import as_bytes, slices

# Documents of each language to learn from, about.
LEARN_FROM = 1500
# Bytes of the longest context.
LONGEST = 3
# How often a context must occur in the texts learned from.
OFTEN = 50
# Size of the table of code lengths.
MODEL_BYTES = 16_000_000
UNKNOWN = "und"
_ASCII_LETTER = re.compile(rb"[A-Za-z]")


def _has_letter(text: bytes) -> bool:
    return bool(_ASCII_LETTER.search(text)) or any(map(str.isalpha, text.decode("utf-8", "replace")))


def _follow(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probability of each symbol (first axis) after a context in each language, given the shorter context's."""
    total, kinds = counts.sum(0), (counts > 0).sum(0)
    open_mass = np.where(counts > 0, 0, shorter).sum(0)
    escape = np.where(open_mass > 0, kinds, 0)
    seen = counts / np.maximum(total + escape, 1)
    unseen = escape / np.maximum(total + escape, 1) * shorter / np.where(open_mass > 0, open_mass, 1)
    return np.where(total == 0, shorter, np.where(counts > 0, seen, unseen))


@dataclass
class LanguageModel:
    """Frozen statistics of all languages over one tree of contexts.

    Contexts are numbered by length: 0 stands for one that isn't kept, 1 for the empty one.  ``longer`` leads from a context
    and the symbol before it to the context longer by that symbol; ``bits`` says what every symbol costs after
    every context in each language.  Bytes have symbols of their own, but those never learned from share one."""

    languages: list[str]
    symbols: np.ndarray
    longer: np.ndarray  # (contexts, symbols)
    bits: np.ndarray  # (contexts * symbols, languages)

    def places(self, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each byte, the row of ``bits`` for it and its longest context; texts begin after newlines."""
        own = self.symbols[raw]
        first = offsets[:-1][offsets[:-1] < offsets[1:]]
        context = longest = np.ones(len(own), np.int32)
        before = own
        for _ in range(LONGEST):
            before = np.concatenate([own[:1], before[:-1]])
            before[first] = self.symbols[ord("\n")]
            context = self.longer[context, before]
            longest = np.maximum(longest, context)
        return longest * self.longer.shape[1] + own

    def predict(self, texts: pa.Array) -> tuple[list[str], list[float]]:
        names, scores = [], []
        for raw, offsets in slices(texts):
            total = np.zeros((len(offsets) - 1, len(self.languages)))
            filled = np.flatnonzero(offsets[:-1] < offsets[1:])
            if len(filled) and self.languages:
                total[filled] = np.add.reduceat(self.bits[self.places(raw, offsets)], offsets[:-1][filled], axis=0,
                                                dtype=np.float64)
            text = raw.tobytes()
            for bits, a, b in zip(total, offsets, offsets[1:]):
                if not self.languages or not _has_letter(text[a:b]):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                else:
                    names.append(self.languages[int(bits.argmin())])
                    scores.append(float(1 / np.exp2(np.maximum(bits.min() - bits, -1000)).sum()))
        return names, scores


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of every byte together with the LONGEST bytes before it, by language."""
    start = b"\n" * LONGEST
    for batch in batches:
        texts: dict[str, list[bytes]] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            texts.setdefault(lang, []).append(text.as_buffer().to_pybytes().lower())
        for lang, own in texts.items():
            b = np.frombuffer(start + start.join(own), np.uint8).astype(np.int64)
            grams, times = np.unique(sum(b[k:len(b) - LONGEST + k] << 8 * (LONGEST - k) for k in range(LONGEST + 1)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams, pa.int64()),
                                              pa.array(times, pa.int64())], ["lang", "gram", "n"])


def _contexts(recent: list[np.ndarray], n: np.ndarray, symbols: int, room: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The kept contexts as a table from (context, symbol before it) to the longer context, and for each length the context
    of every row.  ``recent`` has the symbols before each row's, the nearest first; ``n`` says how often the row occurs."""
    code, found = np.zeros(len(n), np.int64), []
    for length, symbol in enumerate(recent, 1):
        code = code * symbols + symbol
        codes, row = np.unique(code, return_inverse=True)
        found.append((codes, row, np.bincount(row, n)))
    # A context occurs at least as often as any longer one, so none is kept without its shorter ones.
    times = np.concatenate([times for *_, times in found])
    order = np.argsort(-times, kind="stable")[:room]
    kept = np.zeros(len(times), bool)
    kept[order[times[order] >= OFTEN]] = True
    longer = np.zeros((2 + int(kept.sum()), symbols), np.int32)
    nodes, shorter, begin, number = [np.ones(len(n), np.int64)], {0: 1}, 0, 2
    for codes, row, times in found:
        own = np.flatnonzero(kept[begin:begin + len(codes)])
        numbers = np.zeros(len(codes), np.int64)
        numbers[own] = np.arange(number, number + len(own))
        longer[[shorter[c] for c in (codes[own] // symbols).tolist()], codes[own] % symbols] = numbers[own]
        shorter = dict(zip(codes[own].tolist(), numbers[own].tolist()))
        nodes.append(numbers[row])
        begin, number = begin + len(codes), number + len(own)
    return longer, nodes


def learn(docs: DataFrame, per_language: int = LEARN_FROM, model_bytes: int = MODEL_BYTES) -> LanguageModel:
    """A model of the languages in ``docs`` (doc_id, text, lang), from about ``per_language`` documents of each.

    The sample is drawn by a hash of doc_id, so it is the same in every run and its size doesn't follow the
    corpus.  The table of code lengths takes at most ``model_bytes``: with more languages, fewer contexts are kept.
    Rows without a lang or text teach nothing; without any others, every prediction is ``und``.
    """
    docs = docs.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1_000_000)) / 1_000_000
    untaught = LanguageModel([], np.zeros(256, np.int32), np.zeros((2, 1), np.int32), np.zeros((2, 0), np.float32))
    if not sizes:
        return untaught
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    sample = docs.where(draw < shares[F.col("lang")]).select("lang", as_bytes().alias("text"))
    grams = (sample.mapInArrow(_count, "lang string, gram bigint, n bigint").groupBy("lang", "gram")
             .agg(F.sum("n").alias("n")).toPandas())
    if grams.empty:
        return untaught
    gram, n = grams["gram"].to_numpy(), grams["n"].to_numpy()
    known = np.union1d(gram & 255, [ord("\n")])
    symbols = np.zeros(256, np.int32)
    symbols[known] = np.arange(1, len(known) + 1)
    symbols[ord("A"):ord("Z") + 1] = symbols[ord("a"):ord("z") + 1]
    size, (languages, language) = len(known) + 1, np.unique(grams["lang"].to_numpy().astype(str), return_inverse=True)
    own, *recent = (symbols[gram >> 8 * k & 255] for k in range(LONGEST + 1))
    longer, nodes = _contexts(recent, n, size, model_bytes // (4 * size * len(languages)))
    counts = np.zeros((len(longer), size, len(languages)), np.float32)
    for node in nodes:
        np.add.at(counts, (node, own, language), n)
    chances = np.full(counts.shape, 1 / size, np.float32)
    chances[1] = _follow(counts[1], chances[0])
    shorter = np.zeros(len(longer), np.int64)
    for node in range(1, len(longer)):  # shorter contexts have smaller numbers
        if node > 1:
            chances[node] = _follow(counts[node], chances[shorter[node]])
        shorter[longer[node][longer[node] > 0]] = node
    return LanguageModel(languages.tolist(), symbols, longer, -np.log2(chances).reshape(-1, len(languages)))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with the columns lang_pred and score: each whole text's language and how sure it is (0 to 1).

    A text that is null, empty or has no letter is ``und`` with score 0.  Only the text is looked at; repeated
    rows get equal results.  Other columns stay; those already called lang_pred or score are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most MODEL_BYTES, and its tree

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            names, scores = shared.value.predict(texts)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["name", "score"])

    found = docs.withColumn("_language", F.arrow_udf(predict, "struct<name: string, score: double>")(as_bytes(text)))
    return found.withColumns({"lang_pred": F.col("_language.name"), "score": F.col("_language.score")}).drop("_language")
