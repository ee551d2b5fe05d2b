"""Small test corpora. All text is synthetic, generated from syllables of invented languages."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "ka": "ka ki ku ke ko ta ti tu na ni nu ma mi mu ra ri".split(),
    "sch": "sch ung ein ach ber ver keit lich pf tz au ie ür öl".split(),
    "eau": "eau ou oi que ment é è ille ois aux eur ain ç ré".split(),
    "zhy": "zhy wyx gvo dzh yxv bwo xyd jwy vgy dzw".split(),
}
# Inputs every operator must handle: null, empty, blank, very short, unusual whitespace, multibyte, one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "12 34 !?",
    "a b c\x1cd e",
    "😀 𝔘𝔫𝔦 漢字 \x00 é",
    "w" * 100_000,
]

_COLUMN_TYPES = {
    "doc_id": pa.int64(),
    "item_id": pa.int64(),
    "n_chars": pa.int64(),
    "toxic": pa.int32(),
}


def words(text: str | None) -> list[str]:
    """Split ``text`` into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, lang: str = "ka") -> str:
    """Generate text in ``lang``, drawing about a third of the words from a small set of common ones."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang]

    def generate_word() -> str:
        if rng.random() < 1 / 3:
            return rng.choice(syllables[:6])
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(num_words))


def table(**columns: list) -> pa.Table:
    """Build an Arrow table with integer ID, size and label columns. All other columns are strings."""
    return pa.table(
        {
            name: pa.array(values, _COLUMN_TYPES.get(name, pa.string()))
            for name, values in columns.items()
        }
    )


def documents(spark: SparkSession, texts: list, **columns: list) -> DataFrame:
    """Build a documents DataFrame with three partitions. IDs start at 0 unless ``doc_id`` is given."""
    arrow_table = table(**{"doc_id": list(range(len(texts))), "text": texts, **columns})
    return spark.createDataFrame(arrow_table).repartition(3)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, columns that collide with operators' temporary names, and one that needs quoting."""
    conflicting_names = (
        "_record",
        "row",
        "row_key",
        "count",
        "size",
        "start",
        "stays",
        "file",
        "directory",
        "odd.name",
    )
    return docs.withColumns(
        {name: lit("mine") for name in (*conflicting_names, *names)}
    )


def write_corpus(corpus_dir: Path, **tables: pa.Table) -> str:
    """Write each table as a Parquet file in ``corpus_dir`` and return the directory path."""
    corpus_dir.mkdir(exist_ok=True)
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def collect_sorted_by_id(result: DataFrame) -> list:
    """Collect the rows sorted by ``doc_id``, nulls first."""
    return sorted(
        result.collect(), key=lambda row: (row.doc_id is not None, row.doc_id)
    )


def assert_native_plan(result: DataFrame) -> None:
    """Assert that the physical plan has no Python UDFs, Cartesian products or nested loop joins."""
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan)
