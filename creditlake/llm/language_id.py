"""Language identification with one Bloom filter for all languages.

Every slot of the filter holds a bitmask with one bit per language. Looking up an
n-gram takes the conjunction of a few slots and returns all languages that contain it.
Each text counts its n-grams per language, the counts are corrected for the filter's
false positives, and the largest share decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm.hashing import PRIMES
from creditlake.llm.samples import held_out
from creditlake.sources.tables import read_table

UNKNOWN = "und"
GRAM = 4
#: Labelled texts that the filters are learned from, for each language about.
SAMPLE_PER_LANGUAGE = 1_500
#: An n-gram belongs to a language if it is at least this common there, compared with
#: the language where it is most common.
SHARE_OF_MOST = 0.5
SLOTS_PER_GRAM = 12
LOOKUPS = 4
CHUNK_CHARS = 1 << 18


@dataclass
class LanguageFilter:
    """``slots``: the languages' bitmasks, in words of 64 languages; ``wrong``: how
    often each language is returned for an n-gram that no text of the sample has."""

    languages: list[str]
    slots: np.ndarray
    wrong: np.ndarray


def gram_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all letter n-grams, and the number of each text's.

    Texts are read in lower case with every run of other characters as one space, and
    one space at either end. An n-gram may hold spaces, but begins and ends in a text.
    """
    lowered = [t.lower() for t in texts]
    # two breaks between texts: no n-gram that spans them counts
    codes = np.frombuffer(("\n" + "\n\n".join(lowered) + "\n").encode("utf-32-le", "replace"), "<u4")
    lengths = np.fromiter(map(len, lowered), np.int64, len(lowered))
    text = np.repeat(np.arange(len(texts)), lengths + 2)
    kinds, at = np.unique(codes, return_inverse=True) if codes.max() > 0x2FFF else (np.arange(codes.max() + 1), codes)
    letters = np.fromiter((chr(c).isalpha() for c in kinds.tolist()), bool, len(kinds))[at]
    keep = letters.copy()
    keep[1:] |= letters[:-1]
    keep[0] = True
    keep[1:] |= text[1:] != text[:-1]
    codes, text = np.where(letters, codes, 0)[keep].astype(np.uint64), text[keep]
    size = len(codes) - GRAM + 1
    if size < 1:
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    hashes = np.zeros(size, np.uint64)
    for k in range(GRAM):
        hashes = (hashes ^ codes[k : k + size]) * PRIMES[0]
        hashes ^= hashes >> np.uint64(29)
    inside = text[:size] == text[GRAM - 1 :]
    return hashes[inside], np.bincount(text[:size][inside], minlength=len(texts))


def _slots(hashes: np.ndarray, size: int) -> Iterator[np.ndarray]:
    for k in range(LOOKUPS):
        yield (hashes * PRIMES[k + 1] >> np.uint64(20)) % np.uint64(size)


def learn(sample: dict[str, list[str]]) -> LanguageFilter:
    """Filters from texts by language. A language's n-grams are those that aren't much
    more common in another one."""
    languages = sorted(sample)
    counted = []
    for language in languages:
        hashes, counts = np.unique(gram_hashes(sample[language])[0], return_counts=True)
        counted.append((hashes, counts / max(1, counts.sum())))
    grams = np.unique(np.concatenate([h for h, _ in counted] or [np.zeros(0, np.uint64)]))
    most = np.zeros(len(grams))
    for hashes, share in counted:
        at = np.searchsorted(grams, hashes)
        most[at] = np.maximum(most[at], share)
    size = max(1024, SLOTS_PER_GRAM * len(grams))
    slots = np.zeros((-(-len(languages) // 64) or 1, size), np.uint64)
    wrong = np.zeros(len(languages))
    for n, (hashes, share) in enumerate(counted):
        own = hashes[share >= SHARE_OF_MOST * most[np.searchsorted(grams, hashes)]]
        for slot in _slots(own, size):
            slots[n // 64, slot] |= np.uint64(1 << n % 64)
        wrong[n] = np.mean(slots[n // 64] >> np.uint64(n % 64) & np.uint64(1)) ** LOOKUPS
    return LanguageFilter(languages, slots, wrong)


def identify(texts: list[str | None], model: LanguageFilter) -> tuple[list[str], np.ndarray]:
    """Each text's language and the language's share of all counts."""
    names, shares = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
    first = 0
    while first < len(texts):
        last, held = first, 0
        while last < len(texts) and (held == 0 or held < CHUNK_CHARS):
            held += len(texts[last] or "") + 1
            last += 1
        names[first:last], shares[first:last] = _identify([t or "" for t in texts[first:last]], model)
        first = last
    return names.tolist(), shares


def _identify(texts: list[str], model: LanguageFilter) -> tuple[np.ndarray, np.ndarray]:
    hashes, number = gram_hashes(texts)
    places = list(_slots(hashes, model.slots.shape[1]))
    masks = [np.bitwise_and.reduce([word[p] for p in places]) for word in model.slots]
    text = np.repeat(np.arange(len(texts)), number)
    found = np.zeros((len(texts), len(model.languages)))
    for n in range(len(model.languages)):
        has = (masks[n // 64] >> np.uint64(n % 64) & np.uint64(1)).astype(bool)
        found[:, n] = np.bincount(text[has], minlength=len(texts))
    true = np.maximum(found - number[:, None] * model.wrong, 0) / (1 - np.minimum(model.wrong, 0.99))
    names, shares = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
    letters = np.array([any(map(str.isalpha, t)) for t in texts], bool)
    if model.languages and letters.any():
        names[letters] = np.array(model.languages, object)[true.argmax(1)][letters]
        total = true.sum(1)
        shares[letters] = (true.max(1) / np.where(total > 0, total, 1))[letters]
    return names, shares


def labelled_sample(docs: DataFrame, per_language: int) -> dict[str, list[str]]:
    """About ``per_language`` training texts of each language, chosen by a hash of the id."""
    known = docs.where("not held_out and lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64("id", F.lit("language")), F.lit(1 << 20)) / float(1 << 20)
    sample: dict[str, list[str]] = {lang: [] for lang in counts}
    for row in known.where(draw < share[F.col("lang")]).select("lang", "text").toLocalIterator():
        sample[row["lang"]].append(row["text"])
    return sample


def identify_languages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = SAMPLE_PER_LANGUAGE,
) -> DataFrame:
    """One row per document: its id, held_out, lang_pred and score.

    The filters learn from about ``per_language`` labelled texts of each language, none
    of them held out. Every whole text is judged by its letters alone. Texts that are
    null or have no letter get ``und`` and score 0; so does everything if no text is
    labelled. On equal counts the first language in alphabetical order wins.
    """
    named = docs.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"), F.col(f"`{lang_col}`").alias("lang")
    ).withColumn("held_out", held_out(F.col("id")))
    model = docs.sparkSession.sparkContext.broadcast(learn(labelled_sample(named, per_language)))

    @F.pandas_udf("lang_pred string, score double")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, shares = identify(batch.tolist(), model.value)
            yield pd.DataFrame({"lang_pred": names, "score": shares})

    return named.select(F.col("id").alias(id_col), "held_out", judged("text").alias("judged")).select(
        id_col, "held_out", "judged.*"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language that each document is written in, learned from the labelled ones."""
    return identify_languages(read_table(spark, data_dir, "documents"))
