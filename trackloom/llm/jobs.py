"""Full-table jobs and pipeline stages that run each operator with its production settings."""

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from trackloom.llm import (
    jaccard,
    licenses,
    mixing,
    packing,
    pseudonyms,
    quality,
    repetition,
    search,
    toxicity,
    warc,
)
from trackloom.llm.labels import in_fold
from trackloom.llm.tables import read_corpus
from trackloom.operators.skew import repartition_small_scan
from trackloom.sources.scratch import materialize, create_scratch_folder

logger = logging.getLogger(__name__)

# Spark redacts settings with "secret" in their name from its logs.
PSEUDONYM_KEY_SETTING = "spark.trackloom.pseudonyms.secret"
PUBLIC_DEMO_KEY = "public trial key"

# Classifiers predict 1 at or above this score. Held-out folds, given as (fold, n_folds), are excluded from training.
DECISION_THRESHOLD = 0.7
QUALITY_HELD_OUT = 2, 4
TOXICITY_HELD_OUT = 1, 3

SOURCE_WEIGHTS = 5, 2, 1
MIX_BUDGET_SHARE = 1.5
MAX_EPOCHS = 2

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_LENGTH = 2048


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_corpus(spark, data_dir))


def _read_training_labels(
    spark: SparkSession, data_dir: str, held_out: tuple[int, int]
) -> DataFrame:
    return read_corpus(spark, data_dir, "labels").filter(~in_fold(*held_out))


def _build_predictions(
    scores: DataFrame, held_out: tuple[int, int], *extra_cols: str
) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", in_fold(*held_out).alias("held_out"), "score", predicted, *extra_cols
    )


def _get_pseudonym_key(spark: SparkSession) -> str:
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if key is None:
        logger.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    return PUBLIC_DEMO_KEY if key is None else key


def _fit_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    labels = _read_training_labels(spark, data_dir, TOXICITY_HELD_OUT)
    return toxicity.train_toxicity_model(_read_documents(spark, data_dir), labels)


def _build_mix_plan(sizes: DataFrame) -> DataFrame:
    return mixing.plan_mix(
        sizes,
        mixing.cyclic_weights(sizes, SOURCE_WEIGHTS),
        MIX_BUDGET_SHARE,
        MAX_EPOCHS,
    )


def _decompose_documents(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return packing.decompose(
        docs, path, END_OF_DOCUMENT_ID, SEQUENCE_LENGTH
    ).withColumn("ids_crc32", crc32("ids"))


def _build_sequences(chunks: DataFrame, *extra_cols: str) -> DataFrame:
    """Assign each chunk to its own sequence, so its offset is always 0."""
    return packing.assign_length_buckets(chunks).selectExpr(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
        "bucket",
        *extra_cols
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repetition metrics for each document and flag whether to keep it."""
    results = repetition.apply_repetition_rules(_read_documents(spark, data_dir))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(*leading_cols, *results.drop(*leading_cols).columns)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each text and report the number and types of replacements."""
    pseudonymized = pseudonyms.pseudonymize(
        _read_documents(spark, data_dir).select("doc_id", "text"),
        _get_pseudonym_key(spark),
    )
    return pseudonymized.selectExpr(
        "doc_id", "text", "bigint(size(pii_kinds)) AS n_replaced", "pii_kinds"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and their most restrictive terms."""
    return licenses.scan_licenses(_read_documents(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbors by inner product for every 100th embedding, excluding itself."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        col("vec_id").alias("id"),
        search.quantize_vector("embedding", 1024).alias("vector"),
    )
    return search.top_k_by_inner_product(
        vectors.filter("id % 100 = 0"), vectors, 10
    ).withColumnRenamed("id", "vec_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the labels outside the held-out fold and score every document."""
    statistics = materialize(
        quality.document_statistics(_read_documents(spark, data_dir))
    )
    model = quality.train_quality_model(
        statistics, _read_training_labels(spark, data_dir, QUALITY_HELD_OUT)
    )
    return _build_predictions(
        quality.score_quality(statistics, model), QUALITY_HELD_OUT
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labels outside the held-out fold and find each document's toxic passages."""
    scores = toxicity.score_toxicity(
        _read_documents(spark, data_dir), _fit_toxicity_model(spark, data_dir)
    )
    return _build_predictions(scores, TOXICITY_HELD_OUT, "p_value", "passages")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights cycling through 5, 2, 1."""
    sizes = mixing.document_sizes(_read_documents(spark, data_dir))
    return mixing.with_copy_counts(sizes, _build_mix_plan(sizes)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence assignment of each document chunk, with a checksum in place of its token ids.

    The tokenizer is loaded from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
    """
    return _build_sequences(
        _decompose_documents(_read_documents(spark, data_dir), tokenizer_dir).drop(
            "ids"
        )
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return jaccard.jaccard_join(
        _read_documents(spark, data_dir), shingle_words=4, min_similarity=0.85
    )


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and return the record metadata."""
    archive_dir = out_dir or create_scratch_folder(spark, "archive")
    warc.write_warc(read_corpus(spark, data_dir, "pages"), archive_dir)
    return warc.read_warc(spark, archive_dir).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
        "file_name",
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labeled documents in `data_dir`."""
    return toxicity.filter_toxic_documents(
        docs, _fit_toxicity_model(spark, data_dir), DECISION_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group (Jaccard similarity of at least 0.8 on five-word shingles)."""
    return jaccard.remove_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Pseudonymize the PII in `docs` and recompute `n_chars` for modified texts."""
    pseudonymized = pseudonyms.pseudonymize(
        docs.selectExpr("struct(*) AS doc", "text"), _get_pseudonym_key(spark)
    )
    n_chars = expr("if(size(pii_kinds) > 0, length(text), doc.n_chars)")
    doc = col("doc").withField("text", col("text")).withField("n_chars", n_chars)
    return pseudonymized.select(doc.alias("doc")).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample `docs` according to the mix plan. Copies keep their `doc_id`."""
    return mixing.apply_mix_plan(docs, _build_mix_plan(mixing.document_sizes(docs)))


def pack_sequences(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Build training sequences from `docs`, including their token ids."""
    return _build_sequences(_decompose_documents(docs, tokenizer_dir), "ids")


JOBS = (
    repetition_verdicts,
    quality_scores,
    toxicity_scores,
    document_licenses,
    pseudonymized_documents,
    near_duplicate_groups,
    nearest_embeddings,
    source_mix,
    packed_pieces,
    archive_pages,
)
