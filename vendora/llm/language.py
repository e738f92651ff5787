"""Language identification by nearest centroids of character n-grams.

Texts become normalised TF-IDF vectors of hashed byte n-grams (two to four
bytes; case is folded, and everything but letters counts as a blank). A
language is described by several centroids, found by clustering a bounded
sample of its labelled texts, so that different registers keep their own
centre. A text gets the language of the centroid with the highest cosine and
is marked as rejected when even that one is further away than the language's
own texts usually are.

Inverse document frequencies count all labelled texts; only the clustering
works on a sample, of up to `SAMPLE_PER_LANGUAGE` different texts per language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendora.llm.hashing import mix
from vendora.llm.shared import read_corpus, store, text_blocks

FEATURES = 1 << 12
GRAMS = (2, 3, 4)
SAMPLE_PER_LANGUAGE = 400
CENTROIDS = 4
#: A text is rejected if its cosine lies below this share of the sample's texts.
REJECT_QUANTILE = 0.002
VECTORS_AT_ONCE = 512
PIECE_BYTES = 1 << 20


def _pieces(texts: list[bytes]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Texts with their rows, in lists of bounded size; longer texts come in pieces."""
    rows, parts, held = [], [], 0
    for row, text in enumerate(texts):
        for at in range(0, len(text), PIECE_BYTES):
            rows.append(row)
            parts.append(text[at:at + PIECE_BYTES])
            held += len(parts[-1])
            if held >= PIECE_BYTES:
                yield rows, parts
                rows, parts, held = [], [], 0
    if rows:
        yield rows, parts


def gram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Counts of the hashed n-grams of each text, in matrices of a few hundred rows."""
    letters = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"\PL+", " ")
    folded = letters.cast(pa.binary()).to_pylist()
    for at in range(0, len(folded), VECTORS_AT_ONCE):
        part = folded[at:at + VECTORS_AT_ONCE]
        counts = np.zeros(len(part) * FEATURES, np.int64)
        for rows, pieces in _pieces(part):
            size = np.array([len(t) + 2 for t in pieces])
            owner = np.repeat(np.array(rows) * FEATURES, size)
            left = np.repeat(np.cumsum(size), size) - np.arange(len(owner))
            data = np.frombuffer(b" " + b"  ".join(pieces) + b" " * max(GRAMS), np.uint8).astype(np.uint64)
            code = data[:len(owner)]
            for n in range(2, max(GRAMS) + 1):
                code = (code << np.uint64(8)) | data[n - 1:n - 1 + len(owner)]
                if n in GRAMS:
                    inside = left >= n
                    slot = (mix(code[inside]) % np.uint64(FEATURES)).astype(np.int64)
                    counts += np.bincount(owner[inside] + slot, minlength=len(counts))
        yield counts.reshape(len(part), FEATURES)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, k: int, steps: int = 12) -> np.ndarray:
    """Up to ``k`` unit centroids by cosine, started from texts that lie far apart."""
    centroids = vectors[:1]
    while len(centroids) < min(k, len(vectors)):
        furthest = np.argmin((vectors @ centroids.T).max(axis=1))
        centroids = np.vstack([centroids, vectors[furthest]])
    for _ in range(steps):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        means = [vectors[nearest == c].mean(axis=0) if (nearest == c).any() else centroids[c] for c in range(len(centroids))]
        centroids = _unit(np.array(means))
    return centroids


@dataclass
class LanguageModel:
    idf: np.ndarray
    centroids: np.ndarray
    #: Index into ``languages`` for each centroid.
    owner: np.ndarray
    languages: list[str]
    #: Least cosine at which a language's texts are accepted.
    least: np.ndarray


def weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit TF-IDF vectors; frequencies enter by their logarithm."""
    return _unit(np.log1p(counts.astype(np.float32)) * idf)


def _over_texts(df: DataFrame, make: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    return df.mapInArrow(lambda batches: make(text_blocks(batches, "text")), schema)


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each feature occurs, and the number of texts."""
    def count(blocks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES + 1, np.int64)
        for block in blocks:
            total[-1] += block.num_rows
            for counts in gram_counts(block.column("text")):
                total[:-1] += (counts > 0).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(total)], ["feature", "n"])

    total = np.zeros(FEATURES + 1, np.int64)
    for row in _over_texts(texts.select("text"), count, "feature long, n long").groupBy("feature").agg(F.sum("n")).collect():
        total[row[0]] = row[1]
    return total[:-1], int(total[-1])


def _sample(labelled: DataFrame) -> DataFrame:
    """(lang, hash, text): of each language's different texts the `SAMPLE_PER_LANGUAGE` with the smallest hashes."""
    hashed = labelled.select("lang", F.xxhash64("text").alias("hash"), "text")
    distinct = store(hashed.select("lang", "hash").distinct(), "text-hashes")
    # About twice the sample is ranked, so that a large language does not go to one task whole.
    share = store(distinct.groupBy(F.col("lang").alias("of")).agg(
        (F.lit(2.0 * SAMPLE_PER_LANGUAGE) / F.count("*")).alias("share")), "language-shares")
    height = F.col("hash") * F.lit(2.0 ** -64) + F.lit(0.5)
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    chosen = store(distinct.join(share, F.col("lang") == F.col("of")).where(height <= F.col("share"))
                   .withColumn("place", place).where(F.col("place") <= SAMPLE_PER_LANGUAGE)
                   .select("lang", "hash"), "language-sample")
    return hashed.join(chosen, ["lang", "hash"]).groupBy("lang", "hash").agg(F.first("text").alias("text"))


def train(labelled: DataFrame) -> LanguageModel | None:
    """Fit on rows of (text, lang); None if no row has both a letter and a language."""
    usable = labelled.where("lang is not null").where(F.col("text").rlike(r"\p{L}")).select("lang", "text")
    seen, texts = document_frequencies(usable)
    if not texts:
        return None
    sample = _sample(usable).toPandas().sort_values(["lang", "hash"])
    languages = sorted(sample["lang"].unique())
    idf = (np.log((1 + texts) / (1 + seen)) + 0.1).astype(np.float32)
    centroids, owner, least = [], [], []
    for i, language in enumerate(languages):
        own = pa.array(sample["text"][sample["lang"] == language], pa.string())
        vectors = np.vstack([weighted(c, idf) for c in gram_counts(own)])
        found = cluster(vectors, CENTROIDS)
        centroids.append(found)
        owner += [i] * len(found)
        least.append(np.quantile((vectors @ found.T).max(axis=1), REJECT_QUANTILE))
    return LanguageModel(idf, np.vstack(centroids).astype(np.float32), np.array(owner), languages, np.array(least))


def identify(docs: DataFrame, model: LanguageModel | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Language of every row: (key, lang_pred, score, rejected).

    ``score`` is the cosine to the nearest centroid, 0 to 1. A null text or
    one without a letter is ``und`` with score 0, as is every text without a
    model. ``rejected`` marks texts that lie further from their language than
    its own texts do. Repeated rows and null keys are kept.
    """
    def run(blocks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            texts = block.column("text")
            letters = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
            names = np.full(block.num_rows, "und", object)
            score, rejected = np.zeros(block.num_rows), ~letters
            if model and letters.any():
                cosine = np.vstack([weighted(c, model.idf) @ model.centroids.T for c in gram_counts(texts)])
                best = np.argmax(cosine, axis=1)
                language = model.owner[best]
                names[letters] = np.array(model.languages, object)[language[letters]]
                nearest = np.clip(cosine[np.arange(len(best)), best], 0, 1)
                score[letters] = nearest[letters]
                rejected = rejected | (nearest < model.least[language])
            yield pa.RecordBatch.from_arrays([block.column("key"), pa.array(names, pa.string()), pa.array(score),
                                              pa.array(rejected)], ["key", "lang_pred", "score", "rejected"])

    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    return (_over_texts(source, run, f"key {kind}, lang_pred string, score double, rejected boolean")
            .withColumnRenamed("key", key))


def identify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document; a third of the documents is held out from training."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    model = train(docs.where(~held_out).select("text", "lang"))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
