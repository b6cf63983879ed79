"""k-nearest-neighbour toxicity classifier using exact TF-IDF cosine similarity.

Each term in the labelled examples has its own dimension. Toxicity usually depends on only a few words, so without
boosting, a text's nearest neighbours would share only its language and topic. Toxic terms are therefore boosted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import tee
from typing import Generic, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from millpond.llm.block_max import BlockMaxIndex, SparseVector
from millpond.llm.frames import map_texts, stored
from millpond.llm.labels import clean_labels
from millpond.llm.words import (
    ALPHANUMERIC_TABLE,
    WordSequence,
    as_bytes,
    rehash,
    split_words,
    text_slices,
)

VERDICT_TYPE = (
    "struct<score: double, terms: array<string>,"
    " evidence: array<struct<example_id: long, cosine: double, toxic_share: double>>>"
)

_EVIDENCE_EXAMPLES = 3
_FETCH_BATCH_BYTES = 2 << 20
# Added to each neighbour's distance so that an exact match gets a large but finite weight.
_MIN_DISTANCE = 0.01
# Keeps the log-odds of a unanimous vote finite.
_VOTE_SMOOTHING = 0.01
_SKETCH_HASHES, _SKETCH_SHINGLE_WORDS = 4, 5
# Without a boost, other words outweigh toxic terms. With a much larger one, a single ambiguous word flags a long text.
_TOXIC_TERM_WEIGHT = 4
# Priors: the toxic rate among texts that contain a toxic term, and the odds against any given term being toxic.
_MARKED_TOXIC_SHARE = 0.9
_ODDS_AGAINST_MARKING = 300

_T = TypeVar("_T")
_Verdict = tuple[float, list[str], list[tuple[int, float, float]]]


class ExampleGroup(NamedTuple):
    """The lowest doc_id and the label counts of examples that share a vector."""

    first_id: int
    clean: int
    toxic: int


class TfidfSpace:
    """A TF-IDF vector space with smoothed IDF and one dimension per entry in the sorted term `hashes`."""

    def __init__(
        self,
        hashes: np.ndarray,
        doc_freqs: np.ndarray,
        documents: int,
        toxic_terms: list[str],
    ) -> None:
        self._hashes, self._documents = hashes, documents
        # The last entry is for out-of-vocabulary terms, which are assumed to have a document frequency of 1.
        self._holders = np.append(doc_freqs, 1).astype(np.min_scalar_type(documents))
        self.term_at = dict(zip(self.axes_of(toxic_terms).tolist(), toxic_terms))

    def __len__(self) -> int:
        return len(self._hashes)

    def idf(self, term_ids: np.ndarray) -> np.ndarray:
        return 1 + np.log((1 + self._documents) / (1.0 + self._holders[term_ids]))

    def axes_of(self, words: list[str]) -> np.ndarray:
        return _lookup_term_indices(
            self._hashes,
            WordSequence([word.encode() for word in words], ALPHANUMERIC_TABLE).hashes,
        )

    def vectors(self, texts: list[bytes]) -> list[SparseVector]:
        """Return an L2-normalised sqrt(TF) * IDF vector for each text, with toxic terms boosted.

        Out-of-vocabulary terms count towards the norm but do not contribute to dot products.
        """
        text_ids, term_ids, tf = _word_counts(self._hashes, texts)
        weights = (
            np.sqrt(tf)
            * self.idf(term_ids)
            * np.where(np.isin(term_ids, list(self.term_at)), _TOXIC_TERM_WEIGHT, 1)
        )
        weights /= np.sqrt(np.bincount(text_ids, weights**2))[text_ids]
        in_vocab = term_ids >= 0
        splits = np.searchsorted(text_ids[in_vocab], np.arange(1, len(texts)))
        return list(
            map(
                SparseVector,
                np.split(term_ids[in_vocab], splits),
                np.split(weights[in_vocab], splits),
            )
        )

    def terms_in(self, vector: SparseVector) -> list[str]:
        return sorted(
            self.term_at[term_id]
            for term_id in self.term_at.keys() & vector.terms.tolist()
        )


class _SharedBroadcast(Generic[_T]):
    """Broadcasts an object's state so that its large arrays are sent to each executor once and reused across jobs."""

    def __init__(self, spark: SparkSession, value: _T) -> None:
        self._kind, self._state = type(value), spark.sparkContext.broadcast(vars(value))

    @property
    def value(self) -> _T:
        value = object.__new__(self._kind)
        value.__dict__ = self._state.value
        return value


class _PartitionedVectorReader:
    """Iterates over a DataFrame's packed vectors in order. Each pass loads one partition at a time."""

    def __init__(self, packed_df: DataFrame) -> None:
        self._packed = packed_df.select("axes", "weights")

    def __iter__(self) -> Iterator[SparseVector]:
        return map(_unpack_vector, self._packed.toLocalIterator())


class ToxicityModel:
    """A k-NN index of example vectors, with a calibration curve that maps neighbour votes to probabilities."""

    def __init__(
        self, space: _SharedBroadcast[TfidfSpace], groups_df: DataFrame, neighbours: int
    ) -> None:
        self._space, self.neighbours = space, neighbours
        self.terms = list(self.space.term_at.values())
        self.groups, index = _build_index(groups_df, len(self.space))
        self._index = _SharedBroadcast(groups_df.sparkSession, index)
        self._labels = np.array(
            [(group.clean, group.toxic) for group in self.groups], np.int64
        ).reshape(-1, 2)
        self._toxic_share = self._labels[:, 1].sum() / max(self._labels.sum(), 1)
        self._slope, self._intercept = self._calibrate(groups_df)

    @property
    def space(self) -> TfidfSpace:
        return self._space.value

    def judge(self, text: Column | str) -> Column:
        """Return a VERDICT_TYPE column with each text's toxicity probability, toxic terms and nearest examples.

        A text that is null or shares no term with any example has no neighbours and scores 0.
        """
        return map_texts(self._verdicts, VERDICT_TYPE, text)

    def _verdicts(self, texts: list[bytes]) -> list[_Verdict]:
        vectors = self.space.vectors(texts)
        results = self._index.value.search_all(vectors, self.neighbours)
        return [
            self._verdict(vector, group_ids, cosines)
            for vector, (group_ids, cosines) in zip(vectors, results)
        ]

    def _verdict(
        self, vector: SparseVector, group_ids: np.ndarray, cosines: np.ndarray
    ) -> _Verdict:
        terms = self.space.terms_in(vector)
        cosines = np.minimum(cosines, 1)
        if not len(group_ids):
            return 0.0, terms, []
        toxic_rates = self._labels[group_ids, 1] / self._labels[group_ids].sum(axis=1)
        evidence = zip(
            (self.groups[i].first_id for i in group_ids[:_EVIDENCE_EXAMPLES]),
            cosines,
            toxic_rates,
        )
        vote = self._vote(cosines, self._labels[group_ids])
        return _sigmoid(self._slope * vote + self._intercept), terms, list(evidence)

    def _vote(self, cosines: np.ndarray, label_counts: np.ndarray) -> float:
        """Return toxicity log-odds from the neighbours' (clean, toxic) counts, weighted by inverse cosine distance.

        Examples that share a vector are capped at `neighbours` votes in total. If too few neighbours are found, the
        remaining slots use the overall toxic rate at cosine 0, so one incidental term match cannot decide the result.
        """
        group_sizes = label_counts.sum(axis=1)
        weights = np.minimum(group_sizes, self.neighbours) / (
            1 - cosines + _MIN_DISTANCE
        )
        padding = (self.neighbours - len(cosines)) / (1 + _MIN_DISTANCE)
        rate = (
            weights @ (label_counts[:, 1] / group_sizes) + padding * self._toxic_share
        ) / (weights.sum() + padding)
        return np.log((rate + _VOTE_SMOOTHING) / (1 - rate + _VOTE_SMOOTHING))

    def _calibrate(self, groups_df: DataFrame) -> tuple[float, float]:
        """Fit the calibration curve on the examples' leave-one-out votes."""
        partitioned = groups_df.repartition(
            groups_df.sparkSession.sparkContext.defaultParallelism, "first_id"
        )
        votes = partitioned.mapInArrow(
            self._votes_of_others, "vote double, label double, examples double"
        ).collect()
        return _fit_logistic(*np.array(sorted(votes), np.float64).reshape(-1, 3).T)

    def _votes_of_others(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        group_id_by_first_id = {
            group.first_id: i for i, group in enumerate(self.groups)
        }
        votes = []
        rows, query_rows = tee(row for batch in batches for row in batch.to_pylist())
        results = self._index.value.search_all(
            map(_unpack_vector, query_rows), self.neighbours + 1
        )
        for row, (group_ids, cosines) in zip(rows, results):
            query_id = group_id_by_first_id[row["first_id"]]
            for label in np.flatnonzero(self._labels[query_id]):
                counts = self._labels[group_ids]
                counts[group_ids == query_id, label] -= 1
                top_k = np.flatnonzero(counts.any(axis=1))[: self.neighbours]
                if len(top_k):
                    votes.append(
                        (
                            self._vote(cosines[top_k], counts[top_k]),
                            label,
                            self._labels[query_id, label],
                        )
                    )
        yield pa.record_batch(
            list(np.array(votes, np.float64).reshape(-1, 3).T),
            names=["vote", "label", "examples"],
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000, neighbours: int = 15
) -> ToxicityModel:
    """Fit a model on up to `max_examples` documents (doc_id, text) labelled 1 or 0 in `labels` (doc_id, label).

    Examples are sampled by a hash of their id, and near-duplicates are removed. The sample determines the toxic terms
    and bounds the model size. Document frequencies for its vocabulary are computed over all of `docs`.
    Null, conflicting and unmatched labels are ignored, as are examples without words.
    """
    examples = _sample_distinct_examples(docs, labels, max_examples)
    hashes = _vocabulary(examples)
    doc_freqs, num_docs = _document_frequencies(docs, hashes)
    space = _SharedBroadcast(
        docs.sparkSession,
        TfidfSpace(hashes, doc_freqs, num_docs, _select_toxic_terms(examples)),
    )
    return ToxicityModel(space, _group_examples(examples, space), neighbours)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id, score, terms and evidence for each (doc_id, text) row, including duplicates.

    Other columns are ignored. Null and empty texts score 0. Distance ties favour examples without toxic terms.
    Texts are never truncated, and empty input produces an empty result.
    """
    return docs.select("doc_id", model.judge("text").alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose `text` scores below the threshold, preserving all columns."""
    return docs.filter(model.judge("text").score < threshold)


def _lowercase(text: bytes) -> bytes:
    return text if text.isascii() else text.decode(errors="replace").lower().encode()


def _distinct_terms(texts: list[bytes]) -> list[list[bytes]]:
    return [
        list(set(split_words(_lowercase(text), ALPHANUMERIC_TABLE))) for text in texts
    ]


def _lookup_term_indices(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash in the sorted vocabulary, or -1 if it is missing."""
    if not len(vocabulary):
        return np.full(len(hashes), -1)
    indices = np.searchsorted(vocabulary, hashes)
    return np.where(vocabulary.take(indices, mode="clip") == hashes, indices, -1)


def _word_counts(
    vocabulary: np.ndarray, texts: list[bytes]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, vocabulary index and term frequency of each (text, term) pair, ordered by text."""
    words = WordSequence(list(map(_lowercase, texts)), ALPHANUMERIC_TABLE)
    # Most words are duplicates, and a hash table deduplicates them faster than sorting.
    encoded = pa.array(words.hashes).dictionary_encode()
    hashes, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    word_ids = ranks[encoded.indices.to_numpy()]
    pairs, counts = np.unique(
        np.repeat(np.arange(len(texts)), words.counts) << 32 | word_ids,
        return_counts=True,
    )
    return (
        pairs >> 32,
        _lookup_term_indices(vocabulary, hashes)[pairs & 0xFFFFFFFF],
        counts,
    )


def _vocabulary(examples: DataFrame) -> np.ndarray:
    """Return the sorted, distinct hashes of all terms in the examples."""

    def extract_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _iter_text_batches(batches):
            hashes = WordSequence(
                list(map(_lowercase, texts)), ALPHANUMERIC_TABLE
            ).hashes
            yield pa.record_batch(
                [pa.array(hashes.view(np.int64)).unique()], names=["hash"]
            )

    hashes = stored(
        examples.select("text").mapInArrow(extract_hashes, "hash long").distinct()
    ).toArrow()["hash"]
    return np.sort(hashes.to_numpy().view(np.uint64))


def _iter_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes]]:
    return (
        as_bytes(batch["text"][rows])
        for batch in batches
        for rows in text_slices(batch["text"])
    )


def _group_examples(
    examples: DataFrame, space: _SharedBroadcast[TfidfSpace]
) -> DataFrame:
    """Return one row per distinct example vector: packed term indices and weights, sort keys and ExampleGroup fields."""

    def pack_vector(vector: SparseVector) -> tuple[bytes, bytes, bool, int]:
        term_ids = vector.terms.astype(np.int32)
        weights = vector.weights.astype(np.float32)
        most_common_term_id = term_ids[space.value.idf(term_ids).argmin()]
        return (
            term_ids.tobytes(),
            weights.tobytes(),
            bool(space.value.terms_in(vector)),
            most_common_term_id,
        )

    packed_type = (
        "struct<axes: binary, weights: binary, is_marked: boolean, commonest_axis: int>"
    )
    vector = map_texts(
        lambda texts: list(map(pack_vector, space.value.vectors(texts))),
        packed_type,
        "text",
    )
    label_counts = (
        F.count_if(F.col("label") == label).alias(name)
        for label, name in enumerate(("clean", "toxic"))
    )
    vectors_df = examples.select("doc_id", "label", vector.alias("vector"))
    groups_df = vectors_df.groupBy("vector").agg(
        F.min("doc_id").alias("first_id"), *label_counts
    )
    return stored(groups_df.select("vector.*", *ExampleGroup._fields))


def _unpack_vector(row: Row | dict) -> SparseVector:
    return SparseVector(
        np.frombuffer(row["axes"], np.int32), np.frombuffer(row["weights"], np.float32)
    )


def _build_index(
    groups_df: DataFrame, vocab_size: int
) -> tuple[list[ExampleGroup], BlockMaxIndex]:
    # Cluster examples of the same language and similar length into the same index blocks to keep block bounds tight.
    with_size = groups_df.withColumn("size", F.length("axes") + F.length("weights"))
    keys = ["is_marked", "commonest_axis", "size", "first_id"]
    rows = sorted(with_size.select(*keys, "clean", "toxic").collect())
    num_partitions = 1 + sum(row.size for row in rows) // _FETCH_BATCH_BYTES
    vectors = _PartitionedVectorReader(
        with_size.repartitionByRange(num_partitions, *keys).sortWithinPartitions(*keys)
    )
    return [
        ExampleGroup(row.first_id, row.clean, row.toxic) for row in rows
    ], BlockMaxIndex(vectors, vocab_size)


def _sample_distinct_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample (doc_id, label, text) examples, dropping any that share a MinHash with an earlier one of the same label.

    Without deduplication, every word in a heavily duplicated toxic text would look like a toxic term.
    """
    matched_labels = clean_labels(labels).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = F.broadcast(
        matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    sketch = map_texts(_minhash_sketches, "array<long>", "text").alias("sketch")
    key = F.struct("doc_id", F.xxhash64("text")).alias("key")
    examples = stored(
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("*", key, sketch)
    )

    minhashes = examples.select(
        "key", "label", F.posexplode("sketch").alias("function_no", "min_hash")
    )
    first_per_bucket = minhashes.groupBy("label", "function_no", "min_hash").agg(
        F.min("key").alias("key")
    )
    deduped_keys = (
        first_per_bucket.groupBy("key").count().filter(F.col("count") == _SKETCH_HASHES)
    )
    first_per_doc = (
        deduped_keys.groupBy("key.doc_id").agg(F.min("key").alias("key")).select("key")
    )
    return stored(
        examples.join(F.broadcast(first_per_doc), "key")
        .select("doc_id", "label", "text")
        .distinct()
    )


def _minhash_sketches(texts: list[bytes]) -> list[list[int]]:
    words = WordSequence(texts, ALPHANUMERIC_TABLE)
    sketches = []
    shingles = {
        width: words.shingles(width)
        for width in set(np.minimum(words.counts, _SKETCH_SHINGLE_WORDS))
    }
    for start, count in zip(words.bounds, words.counts):
        width = min(count, _SKETCH_SHINGLE_WORDS)
        text_shingles = shingles[width][start : start + count - width + 1]
        sketches.append(
            [rehash(text_shingles, seed).min() for seed in range(_SKETCH_HASHES)]
            if count
            else []
        )
    return sketches


def _select_toxic_terms(examples: DataFrame) -> list[str]:
    """Select terms that indicate toxicity, using a log-likelihood ratio against the base rate."""
    total, toxic_total = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    base_rate = min((toxic_total + 1) / (total + 2), 0.5)
    terms = map_texts(_distinct_terms, "array<string>", "text")
    term_counts = (
        examples.select("label", F.explode(terms).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("examples"), F.sum("label").alias("toxic"))
    )
    num_toxic = F.col("toxic")
    num_clean = F.col("examples") - F.col("toxic")
    toxic_rate = _MARKED_TOXIC_SHARE
    log_ratio = num_toxic * math.log(toxic_rate / base_rate) + num_clean * math.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    toxic_terms = term_counts.filter(
        log_ratio > math.log(_ODDS_AGAINST_MARKING)
    ).select("term")
    return sorted(row.term for row in stored(toxic_terms).collect())


def _document_frequencies(
    docs: DataFrame, vocabulary: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return per-term document frequencies and the document count, which an extra slot tracks in the same pass."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(len(vocabulary) + 1, np.int64)
        for texts in _iter_text_batches(batches):
            _, term_ids, _ = _word_counts(vocabulary, texts)
            np.add.at(doc_freqs, term_ids[term_ids >= 0], 1)
            doc_freqs[-1] += len(texts)
        yield pa.record_batch(
            [np.flatnonzero(doc_freqs), doc_freqs[doc_freqs > 0]],
            names=["axis", "holders"],
        )

    partial_counts = docs.select(F.col("text").alias("text")).mapInArrow(
        count_partition, "axis long, holders long"
    )
    term_ids, totals = (
        stored(partial_counts.groupBy("axis").agg(F.sum("holders").alias("holders")))
        .toArrow()
        .columns
    )
    frequencies = np.bincount(
        term_ids.to_numpy(), totals.to_numpy(), len(vocabulary) + 1
    )
    return frequencies[:-1], int(frequencies[-1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_logistic(
    votes: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept by Newton's method, with weak L2 regularisation towards (1, 0)."""
    features = np.column_stack([votes, np.ones_like(votes)])
    prior = np.array([1.0, 0.0])
    reg_param = 0.1
    coefs = np.zeros(2)
    for _ in range(30):
        probs = _sigmoid(features @ coefs)
        gradient = features.T @ (weights * (probs - labels)) + reg_param * (
            coefs - prior
        )
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + reg_param * np.eye(2)
        coefs -= np.linalg.solve(hessian, gradient)
    return coefs[0], coefs[1]
