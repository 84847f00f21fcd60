"""Small test corpora. All texts, including credentials, are synthetic."""

import random
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "doc_key row rank hash first keep kept score start length sketch fingerprint new_text"

_SYLLABLES = "ba co di fu ge ha ki lo mu ne pa ri so tu ve za".split()
_FUNCTION_WORDS = "the of and to in".split()


def generate_prose(seed, num_words, per_line=12):
    """Generate text that resembles clean prose. Different seeds share no long phrases."""
    rng = random.Random(seed)
    sampled_words = [
        (
            rng.choice(_FUNCTION_WORDS)
            if n % 4 == 0
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for n in range(num_words)
    ]
    return "\n".join(
        " ".join(sampled_words[n : n + per_line]) for n in range(0, num_words, per_line)
    )


EDGE_CASE_ROWS = [
    (101, None),
    (102, ""),
    (103, " \t\n\x0b\x0c\r"),
    (104, "one"),
    (105, "Ünï ÇODE stays one \U0001f600 word\x00s\x1c here\r\nİß"),
    (106, generate_prose("twice", 70)),
    (106, generate_prose("twice", 70)),
    (107, generate_prose("first version", 60)),
    (107, generate_prose("second version", 60)),
    (None, generate_prose("no id", 60)),
    (None, generate_prose("twice", 70)),
    (None, None),
    (-5, generate_prose("negative id", 55)),
    (108, generate_prose("very long", 60_000)),
    (109, "x" * 100_000),
]


def make_documents_df(spark, rows, partitions=3):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).repartition(partitions)


def make_df_with_extra_columns(spark, rows):
    """Build a documents DataFrame with partly null metadata columns and conflicting columns."""
    metadata_exprs = [
        "if(doc_id % 2 = 0, 'en', null) AS lang",
        "bigint(length(text)) AS n_chars",
    ]
    conflicting_exprs = [
        f"'kept as is' AS `{name}`"
        for name in [*CONFLICTING_COLUMNS.split(), "odd.name"]
    ]
    return make_documents_df(spark, rows).selectExpr(
        "*", *metadata_exprs, *conflicting_exprs
    )


def assert_extra_columns_unchanged(result_df, documents_df):
    assert result_df.dtypes == documents_df.dtypes
    for row in result_df.toArrow().to_pylist():
        assert {row[name] for name in [*CONFLICTING_COLUMNS.split(), "odd.name"]} == {
            "kept as is"
        }
        assert row["n_chars"] == (None if row["text"] is None else len(row["text"]))


def read_sample_rows(data_dir, table_name="documents", columns=("doc_id", "text")):
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def words(text):
    return [word.decode() for word in (text or "").encode().split()]


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df):
    assert not any(
        node in get_executed_plan(df) for node in ("EvalPython", "InArrow", "InPandas")
    )
