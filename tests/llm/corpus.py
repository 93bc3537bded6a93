"""Small test corpora and brute-force reference helpers. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "start",
    "ids",
    "digest",
    "salt",
    "kept",
    "class",
    "row",
    "word",
    "position",
    "count",
    "score",
    "host",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n",
    "one",
    "One  word\tafter\nanother\x0b\x0cword ",
    "it's  they'll   ÀÉÎ İstanbul ΟΔΟΣ e\u0301 \u0301 12345 3.14",
    "no\u00a0 break \u00a0space \u2003 wide\u3000 \u0085 line\u2028 end \x1c \x00 nul",
    "日本語のテキスト 🙂🙂 👩\u200d💻",
    "before  <|endoftext|>  after<|endoftext|> <|startoftext|>x",
    "x" * 3000,
]


def random_text(seed, num_words):
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "su", "tå", "vé", "ro", "pi", "zu", "ba", "語"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def assign_ids(texts):
    """Return the texts keyed by ascending id. Ids are sparse and range from negative to beyond 32 bits."""
    return {(i - 2) * 3_000_000_007: text for i, text in enumerate(texts)}


def make_noisy_df(spark, rows, schema, null_id_row):
    """Build a DataFrame of the rows in random order, adding two duplicates, ``null_id_row`` and conflicting columns."""
    rows = [*rows, *rows[:1], *rows[-1:], null_id_row] if rows else []
    random.Random(0).shuffle(rows)
    table = pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], pa.schema(schema)
    )
    return (
        spark.createDataFrame(table)
        .coalesce(3)
        .withColumns({name: lit("other") for name in CONFLICTING_COLUMNS})
    )


def documents(spark, texts):
    schema = {"doc_id": pa.int64(), "text": pa.string()}
    return make_noisy_df(
        spark, list(texts.items()), schema, (None, "a text without an id")
    )


def load_sample_texts(source_dir):
    table = pq.read_table(f"{source_dir}/documents.parquet")
    return dict(sorted(zip(table["doc_id"].to_pylist(), table["text"].to_pylist())))


def encode_texts(path, texts):
    tokenizer = Tokenizer.from_file(path)
    return {
        key: tokenizer.encode(text or "", add_special_tokens=False).ids
        for key, text in texts.items()
    }


def collect_by_id(df):
    """Collect the rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}


def reference_components(ids, edges):
    components = {key: key for key in ids}
    while unmerged_edges := [
        (a, b) for a, b in edges if components[a] != components[b]
    ]:
        for a, b in unmerged_edges:
            components[a] = components[b] = min(components[a], components[b])
    return components


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
