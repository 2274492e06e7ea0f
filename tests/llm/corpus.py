"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import duckdb

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their intermediate and output columns.
CLASHING_COLUMNS = [
    "row",
    "key",
    "id",
    "digest",
    "node",
    "block",
    "words",
    "count",
    "size",
    "a.b",
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed, num_words, vocabulary=5000):
    """Generate ``num_words`` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_words(text, num_replacements, seed):
    """Replace ``num_replacements`` randomly chosen words in the text."""
    rng, tokens = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(tokens)), num_replacements):
        tokens[i] = f"x{rng.randrange(10**9)}"
    return " ".join(tokens)


def make_df(spark, rows, schema, num_partitions=3):
    """Create a DataFrame with extra columns to expose column name collisions in operators."""
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, num_partitions), schema
    )
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CLASHING_COLUMNS))


def make_texts_df(spark, rows, num_partitions=3):
    return make_df(spark, list(rows), "doc_id long, text string", num_partitions)


def sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)


def connect_duckdb(data_dir, table):
    """Open a DuckDB connection with a view over one Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
    )
    return connection


def uses_python_workers(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))
