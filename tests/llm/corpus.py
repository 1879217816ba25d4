"""Small corpora for the operator tests. All texts, addresses, numbers and insults are synthetic."""

import random
import re

from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = (
    "ba co di fe gu ha ji ko lu ma ne pi qua ro su ta vi wo xe yu zé ñi".split()
)


def random_sentence(rng, num_words=9):
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words).capitalize() + "."


def prose(seed, num_sentences=8):
    """Generate lines of synthetic prose from random words."""
    rng = random.Random(seed)
    return "".join(
        random_sentence(rng) + ("\n" if n % 3 == 2 else " ")
        for n in range(num_sentences)
    ).strip()


def replace_random_words(text, seed, num_edits):
    """Return ``text`` with randomly selected words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = random_sentence(rng, 1)
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "ONE"),
    (6, "ถนน 😀 é a b  c\u0085 \x1c\x00 ΟΔΟΣ it's  <|endoftext|>\n\n 12,5 ."),
    (7, prose(7, 3000)),
    (8, prose(8)),
    (8, prose(8)),
    (9, prose(9)),
    (9, prose(10)),
    (None, prose(11)),
    (None, prose(9)),
    (-(2**62), prose(12)),
]


def documents(spark, rows):
    return create_df(spark, DOCUMENT_SCHEMA, rows)


def documents_from_texts(spark, texts):
    return documents(spark, list(enumerate(texts)))


def with_clashing_columns(docs):
    """Add columns to ``docs``, some null, whose names collide with the operators' output and intermediate columns."""
    names = (
        "id",
        "kept",
        "spans",
        "score",
        "label",
        "length",
        "size",
        "set",
        "row_key",
        "count",
        "kind",
        "start",
        "piece",
        "token_ids",
        "keep_id",
        "tie",
        "_fields",
        "_key",
        "_word",
        "_bits",
        "_spans",
        "_assessment",
        "a.b",
    )
    return docs.withColumns(
        {
            name: lit(name if n % 2 else None).cast("string")
            for n, name in enumerate(names)
        }
    )
