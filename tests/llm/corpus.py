"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq

from tests.support import make_arrow_table
from zonecast.llm.stop_words import STOP_WORDS_BY_LANGUAGE

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "digest",
    "key",
    "count",
    "size",
    "first",
    "piece",
    "set",
    "start",
    "a.b",
    "_join_key",
)

EDGE_CASE_TEXTS = [None, "", " \t\n\x0b\x0c\r", "one", "a\u00a0b \x1c c", "\x00 \x00"]
EDGE_CASE_TEXTS += ["İ ß Σς 😀 中文 \ufeff"]


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words mixed with English stop words and occasional line breaks."""
    rng = random.Random(seed)
    stop_words = STOP_WORDS_BY_LANGUAGE["en"].split()

    def next_word() -> str:
        random_word = "".join(
            rng.choices("abcdefghijklmnoprstuvé", k=rng.randint(3, 9))
        )
        return rng.choice(stop_words) if rng.random() < 0.3 else random_word

    return "".join(
        next_word() + rng.choice([" "] * 30 + [". ", ".\n"]) for _ in range(n_words)
    ).strip()


def make_near_duplicate(text: str, seed: int, n_edits: int) -> str:
    """Return a copy of `text` with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(30)}"
    return " ".join(words)


def documents(spark, rows: Iterable[Sequence], partitions: int = 3):
    """Build a documents DataFrame from (doc_id, text[, lang[, source]]) tuples.

    Adds a `row` index and the columns in `CONFLICTING_COLUMN_NAMES`.
    """
    records = []
    for index, (doc_id, text, *metadata) in enumerate(rows):
        lang, source = [*metadata, *["en", "web"][len(metadata) :]]
        n_chars = None if text is None else len(text)
        records.append(
            (doc_id, text, lang, source, n_chars, index, *CONFLICTING_COLUMN_NAMES)
        )
    schema = {
        **DOCUMENT_SCHEMA,
        "row": "bigint",
        **dict.fromkeys(CONFLICTING_COLUMN_NAMES, "string"),
    }
    return spark.createDataFrame(make_arrow_table(schema, records)).repartition(
        partitions
    )


def collect_in_input_order(result_df) -> list[dict]:
    """Collect rows in input order and assert that the pass-through columns are unchanged."""
    rows = sorted(result_df.toArrow().to_pylist(), key=lambda row: row["row"])
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)
    return rows


def read_prepared_rows(folder) -> list[tuple]:
    """Read (doc_id, text) tuples from a prepared `documents` table."""
    table = pq.read_table(f"{folder}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def index_by_doc_id(rows, *columns: str) -> dict:
    """Map each `doc_id` to a tuple of its values in `columns`."""
    return {row["doc_id"]: tuple(row[column] for column in columns) for row in rows}


def repetitive_rows() -> list[tuple]:
    """Build rows for deduplication tests.

    Covers exact and near-duplicates, shared passages, periodic and very long texts, and null,
    negative and duplicate IDs.
    """
    base_text = generate_text(1, 400)
    passage = generate_text(2, 90)
    long_text = generate_text(3, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(10 + seed, 30 + 40 * seed) for seed in range(10)),
        base_text,
        base_text,
        base_text.upper(),
        base_text.replace(" ", "  "),
        *(make_near_duplicate(base_text, seed, 1 + seed % 12) for seed in range(40)),
        *(
            f"{generate_text(100 + seed, seed)} {passage} {generate_text(200 + seed, 50)}"
            for seed in range(60)
        ),
        f"{generate_text(4, 80)} between {generate_text(4, 80)}",
        "ab " * 400,
        "ab " * 19,
        "é" * 201,
        "y" * 400,
        "z" * 401,
        long_text,
        long_text[200_000:201_000],
        "short copy",
        "short copy",
    ]
    random.Random(0).shuffle(texts)
    duplicate_text = generate_text(5, 100)
    return [
        *((7 * index - 50, text) for index, text in enumerate(texts)),
        *[(5000, duplicate_text)] * 2,
        (5001, generate_text(6, 100)),
        (5001, generate_text(6, 120)),
        (None, base_text),
        (None, generate_text(7, 100)),
    ]
