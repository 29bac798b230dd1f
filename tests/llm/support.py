"""Small test corpora and helpers. All text is synthetic, generated from random syllables."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.results import in_order

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "rank variant document station count lines numbers deleted digest length score".split()


def prose(seed, n_words, consonants="bdfgklmnprst", vowels="aeiou"):
    """Generate seeded random text that is unlikely to recur with a different seed."""
    rng = random.Random(seed)

    def generate_word():
        syllables = range(rng.randint(1, 4))
        return "".join(rng.choice(consonants) + rng.choice(vowels) for _ in syllables)

    return " ".join(generate_word() for _ in range(n_words))


def edge_case_documents(long_doc_words=30_000):
    """Return rows with nulls, blanks, unusual bytes, long texts and words, and duplicate ids and rows."""
    duplicate_text = prose("twice", 40)
    shared_text = prose("shared", 60)
    return [
        (-5, ""),
        (1001, None),
        (1002, " \t\n\r\x0b\x0c "),
        (1003, "ÉCOLE École straße \x00 日本語のテキスト 🙂🙂 İstanbul ΟΔΟΣ é ́ it's"),
        (1004, prose("long", long_doc_words)),
        (1005, "a" * 20_000),
        (1006, "12345 !!! 67890"),
        (1007, duplicate_text),
        (1007, duplicate_text),
        (1008, f"{shared_text}\n{prose('one', 50)}"),
        (1008, f"{prose('other', 50)}\n{shared_text}"),
        (2**62, "one"),
        (None, duplicate_text),
        (None, prose("nameless", 30)),
        (None, None),
    ]


def make_df(spark, rows, columns="doc_id long, text string"):
    """Build a multi-partition DataFrame with extra columns that collide with operators' internal names."""
    arrow_types = {"long": pa.int64(), "string": pa.string()}
    schema = pa.schema(
        (name, arrow_types[dtype]) for name, dtype in map(str.split, columns.split(","))
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table).coalesce(3)


def collect_dicts(df):
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def read_table_rows(data_dir, table_name, *columns):
    """Read the given columns of a Parquet table as a list of tuples."""
    table = pq.read_table(
        Path(data_dir) / f"{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_duckdb_query(sql, data_dir, **tables):
    """Query the corpus and extra Arrow tables in DuckDB, returning column names and sorted rows."""
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        for name, table in tables.items():
            conn.register(name, table)
        result = conn.sql(sql)
        return result.columns, in_order(result.fetchall())


def rank_of(doc_id):
    """Return a sort key that orders document ids with nulls last."""
    return float("inf") if doc_id is None else doc_id


def reference_words(text):
    """Split text into byte tokens on ASCII whitespace, lowercasing only A-Z."""
    return (text or "").encode().lower().split()
