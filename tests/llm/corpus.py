"""Helpers for building small synthetic corpora with realistic edge cases."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from millpond.llm.frames import arrow_type

DOCS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    *(
        "document",
        "row",
        "fingerprint",
        "node",
        "root",
        "count",
        "score",
        "label",
        "lines",
        "spans",
        "new_text",
    ),
    *(
        "start",
        "found",
        "counts",
        "key",
        "statistics",
        "verdict",
        "passing_0",
        "digest",
        "rank",
        "shard",
        "piece",
    ),
]


def table(spark, rows, schema=DOCS_SCHEMA):
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(list(rows), arrow_type(schema))), schema
    )


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def assert_conflicting_columns_preserved(rows):
    assert rows and all(
        row.asDict()[name] == f"own {name}"
        for row in rows
        for name in CONFLICTING_COLUMN_NAMES
    )


class RandomTextGenerator:
    """Generates text from random words that are unlikely to repeat by chance."""

    def __init__(self, seed, vocabulary=5000):
        self.rng = random.Random(seed)
        letters = "abcdefghijklmnoprstuvéßñ"
        self._vocabulary = [
            "".join(self.rng.choices(letters, k=self.rng.randint(2, 9)))
            for _ in range(vocabulary)
        ]

    def words(self, count):
        return self.rng.choices(self._vocabulary, k=count)

    def text(self, num_words):
        return " ".join(self.words(num_words))

    def edited(self, text, num_edits):
        words = text.split(" ")
        for index in self.rng.sample(range(len(words)), num_edits):
            words[index] = self.text(1)
        return " ".join(words)


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using label propagation."""
    labels = {node: node for node in nodes}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
