"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string

import pyarrow as pa

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu ré ña öl".split()

# Column names and aliases that the operators use internally.
CONFLICTING_COLUMNS = "doc variant docs found row key name salt count rank score host path removed spans".split()
CONFLICTING_COLUMNS += "n_words position words lines windows others".split()

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\v\f\r "),
    (9004, "one"),
    (9005, "ONE"),
    (9006, "É é 😀\u00a0x\x00y"),
]


def lower(text):
    return (text or "").translate(_LOWER)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


class TextGenerator(random.Random):
    def words(self, n):
        return [
            "".join(self.choices(_SYLLABLES, k=self.randint(1, 4))) for _ in range(n)
        ]

    def sentence(self, max_words=14):
        return " ".join(
            self.words(self.randint(1, max_words))
        ).capitalize() + self.choice("...!?")

    def prose(self, n_sentences):
        return "".join(
            self.sentence() + self.choice("    \n") for _ in range(n_sentences)
        ).strip()

    def edited(self, text, n_edits):
        tokens = text.split(" ")
        for word in self.words(n_edits):
            tokens[self.randrange(len(tokens))] = word
        return " ".join(tokens)


def make_documents_df(spark, rows, clashing=False, **columns):
    """Build a DataFrame of ``(doc_id, text)`` rows in up to three partitions, with optional extra string columns."""
    table = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    extra_columns = {
        name: ["extra"] * len(rows)
        for name in [*CONFLICTING_COLUMNS, "dotted.name"]
        if clashing
    }
    table |= {
        name: pa.array(values, pa.string())
        for name, values in (extra_columns | columns).items()
    }
    return spark.createDataFrame(pa.table(table)).coalesce(3)


def collect_rows(df):
    return df.toArrow().to_pylist()


def spans_to_tuples(spans):
    return [(span["start"], span["end"]) for span in spans]
