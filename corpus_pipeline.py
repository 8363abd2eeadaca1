"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and returns the input of the next stage. All but the last preserve the input
schema. Null and duplicate row handling is documented on each stage's operator in `trackloom.llm`.
"""

from pyspark.sql import DataFrame, SparkSession

from trackloom.llm import jobs
from trackloom.llm.tables import read_corpus
from trackloom.operators.skew import repartition_small_scan
from trackloom.sources.scratch import release_materialized, materialize

STAGES = [
    ("toxicity", jobs.drop_toxic),
    ("near_duplicates", jobs.drop_near_duplicates),
    ("pii", jobs.replace_personal_data),
    ("mixing", jobs.mix_sources),
    ("packing", jobs.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in `sf_dir`.

    Each stage's output is materialized as Parquet in the shared directory, then the previous output is released.
    """
    docs = repartition_small_scan(read_corpus(spark, sf_dir))
    materialized_dfs = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release_materialized(*materialized_dfs)
        materialized_dfs = [docs]
    return docs
