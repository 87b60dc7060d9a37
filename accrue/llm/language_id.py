"""Language identification in two steps: the family first, then the language within it.

A text is a bag of byte n-grams of its lower-case letters, hashed into ``BUCKETS`` relative
frequencies. A linear support vector machine for each pair of families votes on the family, and one
for each pair of languages in it votes on the language, so that closely related languages are only
compared with each other, on the features that tell them apart.

The machines learn from at most about ``per_language`` documents of each language (fewer if there are many
languages, so that there are ``MOST_ROWS`` in all), drawn by a hash of id and text. Only the n-gram counts of
this sample reach the driver, compressed to a few KB each, and are unpacked for one machine at a time. Every
document is then predicted from its whole text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accrue.llm.columns import map_column
from accrue.llm.shared import read_table, work_folder
from accrue.llm.word_cache import slices
from accrue.llm.word_hashes import BASE

# Language families by ISO 639-1 code; languages that are not listed form families with those most like them.
FAMILIES = {
    "germanic": "af da de en fy is lb nl no nb nn sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt uz",
    "indic": "bn gu hi mr ne pa sa ur",
    "uralic": "et fi hu",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
BUCKETS, SIZES = 4096, (2, 3, 4)
MOST_ROWS = 16_000
LETTER = re.compile(r"[^\W\d_]")
LETTERS_ONLY = bytes(b if b >= 128 or ord("a") <= b <= ord("z") else 32 for b in range(256))


def ngram_places(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram of all texts, one row per n-gram size, and where each text starts."""
    encoded = [f" {t.lower()} ".encode().translate(LETTERS_ONLY) for t in texts]
    data = np.frombuffer(b"".join(encoded) + b" " * max(SIZES), np.uint8).astype(np.uint32)
    count = len(data) - max(SIZES)
    places, total = np.empty((len(SIZES), count), np.uint32), data[:count]
    for i in range(1, max(SIZES)):
        total = total * np.uint32(BASE & 0xFFFFFFFF) + data[i : i + count]
        if i + 1 in SIZES:
            places[SIZES.index(i + 1)] = (total ^ (total >> 15)) * np.uint32(0x85EBCA6B) >> np.uint32(20)
    return places, np.cumsum([0, *map(len, encoded[:-1])])


def counted(texts: list[str]) -> Iterator[np.ndarray]:
    """How often each text has an n-gram of each bucket."""
    for text in texts:
        yield np.bincount(ngram_places([text])[0].ravel(), minlength=BUCKETS)


def features(counts: Iterable[np.ndarray], size: int) -> np.ndarray:
    """Relative frequencies, scaled so that typical vectors have length one, and a last column of ones."""
    rows = np.ones((size, BUCKETS + 1), np.float32)
    for row, count in zip(rows, counts):
        row[:BUCKETS] = count * (20 / count.sum())
    return rows


def unpacked(rows: list[bytes]) -> np.ndarray:
    """Features of sampled texts, whose counts are kept compressed."""
    return features((np.frombuffer(zlib.decompress(row), np.uint32) for row in rows), len(rows))


def train_svm(x: np.ndarray, positive: np.ndarray, cost: float = 10.0, rounds: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss), the last one its bias.

    Dual coordinate descent: each step solves for the weight of one training row. ``x`` ends with a column of ones.
    """
    sign = np.where(positive, 1.0, -1.0)
    share = np.where(positive, len(x) / max(1, positive.sum()), len(x) / max(1, (~positive).sum())) / 2
    slack = 1 / (2 * cost * share)
    weights, alpha, norm = np.zeros(x.shape[1]), np.zeros(len(x)), np.einsum("ij,ij->i", x, x, dtype=np.float64) + slack
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(x)):
            gap = sign[i] * (x[i] @ weights) - 1 + slack[i] * alpha[i]
            new = max(0.0, alpha[i] - gap / norm[i])
            if new != alpha[i]:
                weights += (new - alpha[i]) * sign[i] * x[i]
                alpha[i] = new
    return weights


def alike(means: np.ndarray, most: int) -> list[np.ndarray]:
    """The rows in groups of at most ``most``, halved again and again along the direction in which they differ most."""
    groups, done = [np.arange(len(means))], []
    while groups:
        rows = groups.pop()
        if len(rows) <= most:
            done.append(rows)
            continue
        centred = means[rows] - means[rows].mean(0)
        direction = np.linalg.eigh(centred @ centred.T)[1][:, -1]
        groups += np.array_split(rows[np.argsort(direction, kind="stable")], 2)
    return done


def families_of(means: dict[str, np.ndarray]) -> dict[str, list[str]]:
    """The languages of each family; ``means`` has the mean features of each language."""
    family_of = {language: FAMILY_OF[language] for language in means if language in FAMILY_OF}
    if alone := sorted(set(means) - set(family_of)):
        for rows in alike(np.array([means[language] for language in alone]), int(len(alone) ** 0.5)):
            family_of |= {alone[i]: f"like {alone[rows[0]]}" for i in rows}
    families: dict[str, list[str]] = {}
    for language in sorted(means):
        families.setdefault(family_of[language], []).append(language)
    return families


class LanguageModel:
    """Families, their languages, and a machine for each pair of either that has to be told apart."""

    def __init__(self, families: dict[str, list[str]]):
        self.families = families
        self.pairs = [pair for names in (sorted(families), *families.values()) for pair in combinations(names, 2)]
        self.weights = np.zeros((BUCKETS + 1, len(self.pairs)), np.float32)

    def learn(self, sample: dict[str, list[bytes]]) -> None:
        """Train every machine on the sampled texts of the languages on its two sides."""
        members = self.families | {language: [language] for names in self.families.values() for language in names}
        for column, pair in enumerate(self.pairs):
            first, second = ([row for language in members[name] for row in sample[language]] for name in pair)
            self.weights[:, column] = train_svm(unpacked(first + second), np.arange(len(first) + len(second)) < len(first))

    def _margins(self, texts: list[str]) -> np.ndarray:
        """What each machine says of each text, summed over the n-grams of the whole text."""
        if len(self.pairs) > BUCKETS // 100:  # then counting the n-grams first is faster
            parts = [texts[i : i + 1000] for i in range(0, len(texts), 1000)]
            return np.concatenate([features(counted(part), len(part)) @ self.weights for part in parts])
        places, starts = ngram_places(texts)
        sums = np.zeros((len(texts), len(self.pairs)))
        for column in range(len(self.pairs)):
            weights = np.ascontiguousarray(self.weights[:BUCKETS, column])
            each = weights[places[0]]
            for row in places[1:]:
                each += weights[row]
            sums[:, column] = np.add.reduceat(each, starts, dtype=np.float64)
        sizes = np.diff(np.r_[starts, places.shape[1]])
        return sums * (20 / len(SIZES) / sizes)[:, None] + self.weights[BUCKETS]

    def _vote(self, chances: dict[tuple[str, str], float], names: list[str]) -> tuple[str, float]:
        """The name that wins most comparisons, and its least chance in them."""
        against = {a: [chances[a, b] if (a, b) in chances else 1 - chances[b, a] for b in names if b != a] for a in names}
        best = max(names, key=lambda a: (sum(c > 0.5 for c in against[a]), sum(against[a])))
        return best, min(against[best], default=1.0)

    def predict(self, texts: list[str | None]) -> list[list]:
        """Languages and scores; a text without letters is ``und`` with score 0."""
        found, scores = ["und"] * len(texts), [0.0] * len(texts)
        readable = [i for i, t in enumerate(texts) if t and LETTER.search(t)]
        if readable and self.families:
            chances = 1 / (1 + np.exp(-3 * self._margins([texts[i] for i in readable])))
            for i, row in zip(readable, chances.tolist()):
                by_pair = dict(zip(self.pairs, row))
                family, sure = self._vote(by_pair, sorted(self.families))
                found[i], within = self._vote(by_pair, self.families[family])
                scores[i] = min(1.0, max(0.0, sure * within))
        return [found, scores]


def learn_languages(labelled: DataFrame, per_language: int = 600, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Train on rows with text and language, at most about ``per_language`` of each."""
    spark = labelled.sparkSession
    rows = labelled.select(F.xxhash64(id_col, text_col).alias("drawn"), F.col(lang_col).alias("lang"), F.col(text_col).alias("body")).dropna(subset=["lang", "body"])
    folder = work_folder(spark, "languages")
    rows.groupBy("lang").agg(F.count(F.lit(1)).alias("count")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")  # its size is known now, so Spark can choose the join
    wanted = min(per_language, MOST_ROWS // max(1, counts.count()) + 1)
    drawn = F.pmod("drawn", F.lit(1_000_000)) < F.lit(wanted) / F.col("count") * 1_000_000

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch["body"].tolist()):
                packed = [zlib.compress(count.astype(np.uint32).tobytes(), 1) for count in counted(part)]
                yield pd.DataFrame({"lang": batch["lang"].iloc[: len(part)].tolist(), "x": packed})
                batch = batch.iloc[len(part) :]

    # Repeated texts are drawn together, so only one of each is kept.
    drawn_texts = rows.join(counts, "lang").where(drawn).select("lang", "body").distinct()
    sample: dict[str, list[bytes]] = {}
    for row in drawn_texts.mapInPandas(run, "lang string, x binary").collect():
        sample.setdefault(row["lang"], []).append(bytes(row["x"]))
    sample = {language: sorted(texts) for language, texts in sample.items()}  # however the rows arrived
    model = LanguageModel(families_of({language: unpacked(texts)[:, :BUCKETS].mean(0) for language, texts in sample.items()}))
    model.learn(sample)
    return model


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from nothing but the text; they replace columns of those names.

    A null text, one without letters, and every text if the model knows no language is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the number of languages
    return map_column(docs, text_col, {"lang_pred": "string", "score": "double"}, lambda texts: shared.value.predict(texts))


def held_out(id_col: str = "doc_id") -> Column:
    """True for the quarter of the documents that models do not learn from."""
    return F.coalesce(F.crc32(F.encode(F.col(id_col).cast("string"), "UTF-8")) % 4 == 2, F.lit(False))


def identify(docs: DataFrame) -> DataFrame:
    """Learn from the labelled documents that are not held out, then predict all of ``docs``.

    An empty table stays empty; repeated rows get equal results.
    """
    return predict_languages(docs, learn_languages(docs.where(~held_out())))


def language_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document, and whether it was held out from training."""
    docs = read_table(spark, source_dir, "documents")
    model = learn_languages(docs.where(~held_out()))
    return predict_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
