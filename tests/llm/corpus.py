"""Synthetic documents and helpers for the corpus tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.compare import collect_sorted_rows

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = """
bits root key count size shard slot score spans lang_pred n_words n_tokens quota id host
_row _order _quota _use _host _layout _lookup_source _lookup__host
""".split()

SYLLABLES = {
    "north": "sk vik hol gar ny dr ost fj berg".split(),
    "south": "la mi ta ro nu zé pa io que".split(),
    "east": "ко ни ша да ре ль мо ст".split(),
}


def generate_text(seed, n_words, language="north"):
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_rows():
    """Return (ID, text) rows with nulls, blanks, non-Latin scripts, long text and duplicates."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r"),
        (9004, "12345 ... !!!"),
        (9005, "One"),
        (9006, "İ 😀 ß\x00 ÉCOLE 漢字  "),
        (9007, generate_text("long", 70_000)),
        (9008, generate_text("twice", 30)),
        (9008, generate_text("twice", 30)),
        (None, generate_text("nameless", 30)),
        (-5, generate_text("negative", 30)),
    ]


def create_df(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema).coalesce(3)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS), "1 AS `odd.name`"
    )


def write_tables(tables_dir, documents, benchmark=()):
    tables = {
        "documents": (DOCUMENTS_SCHEMA, documents),
        "benchmark": (BENCHMARK_SCHEMA, benchmark),
    }
    for name, (schema, rows) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, tables_dir / f"{name}.parquet")
    return str(tables_dir)


def read_rows(tables_dir, table_name, *columns):
    table = pq.read_table(f"{tables_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_doc_ids(df):
    return [doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
