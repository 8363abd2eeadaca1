"""Corpus table schemas. Each table is stored in the data directory as `<name>.parquet`, a file or a directory."""

from pyspark.sql import DataFrame, SparkSession

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table with its explicit schema."""
    return spark.read.schema(CORPUS_TABLES[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
