"""Helpers for building small document DataFrames. All text is synthetic test data."""

import random
import re
from collections import Counter

import pyarrow as pa

# Column names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "block component_id counts edges fingerprint fit group guess hash host kept length node score "
    "signatures spans start text_key verdict words words_spans"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "  Two\twords\r\n",
    "it's they'll 12,345.6 !!! <|endoftext|>",
    "a\u00a0b \u2003 c\u3000 \u0085d \x1c e\x00f \n\n g  ",
    "ÄÖÜ İstanbul ΣΊΣΥΦΟΣ straße",
    "Привет мир 日本語の テキスト 😀😀 e\u0301",
    "a" * 3_000,
    "la " * 200,
    "1234 5678 ...",
]


def make_edge_case_rows(first_id=1_000):
    """Return rows covering edge-case texts, a very long text, a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(99, 40_000)], first_id))
    return [
        *rows,
        (-1, "same row"),
        (-1, "same row"),
        (-2, "x"),
        (-2, "y z"),
        (None, "no id"),
    ]


def generate_text(seed, num_words):
    rng = random.Random(seed)
    syllables = "ba ke li mo nu ra se ti vo zu".split()

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "is"])
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(num_words))


def mutate_text(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def make_df(spark, rows, **column_types):
    """Create a three-partition DataFrame from the rows, appending any missing CONFLICTING_COLUMNS."""
    data_columns = {
        name: pa.array([row[i] for row in rows], column_types[name])
        for i, name in enumerate(column_types)
    }
    extra_columns = {
        name: pa.array([name] * len(rows), "string")
        for name in CONFLICTING_COLUMNS
        if name not in data_columns
    }
    return spark.createDataFrame(pa.table(data_columns | extra_columns)).repartition(3)


def make_documents_df(spark, rows):
    return make_df(spark, rows, doc_id="int64", text="string")


def collect_multiset(rows, *columns):
    return Counter(tuple(row) for row in rows.select(*columns or "*").collect())


def find_connected_components(nodes, is_linked):
    """Map each node to the smallest node in its connected component by comparing all pairs."""
    labels = {node: node for node in nodes}
    edges = [(a, b) for a in nodes for b in nodes if a < b and is_linked(a, b)]
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def enumerate_segmentations(word, vocabulary):
    if not word:
        yield []
    for prefix_length in range(1, len(word) + 1):
        if word[:prefix_length] in vocabulary:
            yield from (
                [word[:prefix_length], *rest]
                for rest in enumerate_segmentations(word[prefix_length:], vocabulary)
            )


def get_physical_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()
