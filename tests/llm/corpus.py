"""Small synthetic text corpora for the tests."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba co de fi gu ha je ki lo mu na pe ri so tu ve ño ße".split()

# Column names that the operators use internally.
COLLIDING_COLUMNS = """row key rank node item piece length token count score document measures kept shard
slot fingerprint text_hash sequence_id offset secrets n_words""".split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate sentences of synthetic words; different seeds share no long phrases."""
    rng = random.Random(str(seed))

    def generate_word() -> str:
        letters = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))
        return letters + rng.choice(["", "", "", ".", ","])

    return " ".join(generate_word() for _ in range(num_words))


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\v\f "),
    (903, "One"),
    (904, "two  WORDS\n"),
    (905, "ÄÖ İ 😀 \u00a0 漢字\u2003x \x00\x1f\x85 e\u0301 it's"),
    (906, generate_text("very long", 200_000)),
    (907, generate_text("repeated row", 40)),
    (907, generate_text("repeated row", 40)),
    (908, generate_text("one id", 30)),
    (908, generate_text("two texts", 30)),
    (None, generate_text("no id", 30)),
    (None, None),
    (-(2**63), "x" * 5000),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *, add_colliding_columns: bool = True
) -> DataFrame:
    """Build a multi-partition (id, text) DataFrame with extra columns to test name collisions."""
    rows = list(rows)
    table = pa.table(
        {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array([row[1] for row in rows], pa.string()),
        }
    )
    extra_columns = dict.fromkeys(
        COLLIDING_COLUMNS if add_colliding_columns else [], lit("extra")
    )
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Return the same rows, but make each task's first attempt fail after emitting them."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost by the test")

    return df.mapInArrow(fail_first_attempt, df.schema)
