"""Small synthetic corpora with exact duplicates, near duplicates, shared passages and edge cases."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "one\n",
    "Two words",
    "two  words",
    "É two words",
    "é two words",
    "no break space\x1f and\x00nul",
    "中文 没有 空格 😀 emoji here too",
    "x" * 50_000,
    "la " * 3000,
    "la " * 40,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def make_near_duplicate_corpus(
    seed: int, n_families: int = 40
) -> list[tuple[int, str | None]]:
    """Generate families of near-duplicate documents with varying lengths, a few shared passages and random ids."""
    rng = random.Random(seed)
    vocabulary = [f"{'word' * rng.randrange(4)}{i}" for i in range(300)]
    passages = [rng.choices(vocabulary, k=length) for length in (12, 13, 30, 200)]
    texts = list(EDGE_CASE_TEXTS)
    for _ in range(n_families):
        words = rng.choices(vocabulary, k=rng.choice([3, 6, 9, 19, 35, 66, 130, 270]))
        for _ in range(rng.choice([1, 2, 4, 9])):
            texts.append(rng.choice([" ", "\n", "  "]).join(words))
            edit_pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            inserted = rng.choice(
                [
                    [],
                    [],
                    rng.choices(vocabulary, k=1 + len(words) // 12),
                    rng.choice(passages),
                ]
            )
            words = words[:edit_pos] + inserted + words[edit_pos + rng.randrange(3) :]
    texts += [
        " ".join(passages[-1] + rng.choices(vocabulary, k=rng.randrange(60)))
        for _ in range(25)
    ]
    return list(zip(rng.sample(range(-500, 5000), len(texts)), texts))


def reference_components(ids, edges) -> dict:
    """Map each id to the smallest id in its connected component."""
    component_ids = {node: node for node in ids}
    while any(component_ids[src] != component_ids[dst] for src, dst in edges):
        for src, dst in edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
