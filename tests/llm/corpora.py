"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cindergrid.frames import create_small_dataframe

SYLLABLES = {
    "en": "th an er on re ing ed wh sh ly".split(),
    "de": "sch ein ung keit ü ß pf ver ge tz".split(),
    "fr": "eau é oi que ç ment aux è ille ou".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "1234 5678 !?",
    "They'll say it's   I'VE\n\n  spaced \u00a0\u2003\u0085\x1c out  ",
    "nul \x00 and emoji 👩‍👩‍👧 and 漢字かな and e\u0301 and İſK ½ ٣",
    "letters of late Unicode versions: a\u1c89b c\ua7ceb \U000323b0x 1\U00011de02",
    "one<|endoftext|> two <|endoftext|><|endoftext|>",
    "same text twice",
    "same text twice",
]


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return create_small_dataframe(
        spark, list(enumerate(texts)), "doc_id bigint, text string"
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with operators' internal columns, plus one with a dotted name."""
    return df.withColumns({name: F.lit(f"own {name}") for name in ("a.b", *names)})


def collect_sorted(df: DataFrame, sort_key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(sort_key).to_pylist()


def sample_rows(data_dir: str, table: str = "documents") -> list[dict]:
    rows = pq.read_table(f"{data_dir}/{table}.parquet")
    return rows.sort_by(rows.column_names[0]).to_pylist()
