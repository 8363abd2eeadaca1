"""Detect toxic passages, even when they make up a small fraction of a document.

Each token is scored by its log-odds of appearing in toxic versus clean texts, and a single pass finds all
maximal-scoring segments of a text. An extreme-value distribution fitted on clean texts gives the probability of
such segments occurring by chance at that text length, so long texts are not penalized. Scoring needs no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    size,
)

from trackloom.llm.kernels.arrays import lengths_to_offsets, run_start_mask, find_runs
from trackloom.llm.kernels.segments import (
    STEM_LENGTHS,
    STEM_MARK,
    ExtremeValueParams,
    cue_scores,
    log_p_value,
    maximal_segments,
    tokenize_texts,
)
from trackloom.llm.kernels.shingles import shingle_hashes
from trackloom.llm.kernels.words import Pieces, chunks
from trackloom.llm.labels import training_sample
from trackloom.llm.texts import with_small_arrow_batches, compute_text_metrics
from trackloom.operators.ranking import top_n_per_group
from trackloom.sources.scratch import release_materialized, materialize

# Regularize the extreme-value fit when clean texts are scarce or mislabelled.
ASSUMED_SEGMENTS = 10
MAX_EXCESS = 8.0

PASSAGES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "length": pa.int64(),
            "log_odds": pa.float64(),
            "e_value": pa.float64(),
        }
    )
)
TOXICITY_SCORE_SCHEMA = (
    "score double, p_value double, n_tokens bigint, n_cues bigint, "
    "passages array<struct<start: bigint, length: bigint, log_odds: double, e_value: double>>"
)


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Hyperparameters for training a toxicity model.

    A cue is a token or stem that indicates toxicity. The Dirichlet prior adds a pseudocount of `prior_count` plus
    `prior_share` times the cue's count, split in proportion to the class totals. Cues must reach `min_log_odds` and
    `min_g_statistic`. The model is broadcast, and keeps only the `max_cues` most significant cues. One in every
    `calibrate_every` clean texts is held out for calibration.
    """

    max_training_rows: int = 200_000
    prior_count: float = 1.0
    prior_share: float = 0.02
    min_log_odds: float = 2.5
    min_g_statistic: float = 15.0
    max_cues: int = 100_000
    calibrate_every: int = 3


@dataclass(frozen=True)
class ToxicityModel:
    """Cue log-odds, background log-odds for other tokens, the null distribution and the prior log-odds of toxicity."""

    cues: dict[str, float]
    background: float = -1.0
    chance: ExtremeValueParams = ExtremeValueParams()
    prior: float = 0.0

    def scan(
        self, texts: pa.Array, max_e_value: float = 0.0
    ) -> dict[str, np.ndarray | pa.Array]:
        """Compute the `TOXICITY_SCORE_SCHEMA` columns for a chunk of texts."""
        tokens = tokenize_texts(texts)
        n_tokens = tokens.per_text()
        scores = cue_scores(tokens, self.cues)
        hits = np.flatnonzero(scores)
        cues = list(
            zip(
                (hits - lengths_to_offsets(n_tokens)[tokens.text[hits]]).tolist(),
                scores[hits].tolist(),
            )
        )

        log_p = np.zeros(len(texts))
        passages = [[] for _ in range(len(texts))]
        for run_start, run_length in zip(*find_runs(tokens.text[hits])):
            text_idx = tokens.text[hits[run_start]]
            segments = maximal_segments(
                cues[run_start : run_start + run_length], self.background
            )
            neg_log_e_values = [
                self.chance.surprise(segment.score, n_tokens[text_idx])
                for segment in segments
            ]
            log_p[text_idx] = log_p_value(neg_log_e_values)
            passages[text_idx] = [
                (
                    segment.start,
                    segment.end - segment.start,
                    segment.score,
                    math.exp(-neg_log_e),
                )
                for segment, neg_log_e in zip(segments, neg_log_e_values)
                if math.exp(-neg_log_e) <= max_e_value
            ]
        return {
            "score": self._probability(log_p),
            "p_value": np.exp(log_p),
            "n_tokens": n_tokens,
            "n_cues": tokens.per_text(scores > 0),
            "passages": pa.array(passages, PASSAGES_TYPE),
        }

    def _probability(self, log_p: np.ndarray) -> np.ndarray:
        """Return the posterior using the Bayes factor 1 / (e p (1 - ln p)) (Sellke, Bayarri and Berger, 2001)."""
        return 1 / (1 + np.exp(1 + log_p + np.log1p(-log_p) - self.prior))


def _deduplicate_examples(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Keep one labelled text per `family` and label, so words from heavily duplicated texts don't become cues.

    `family` is the MinHash of a text's three-word shingles, which near-duplicates are likely to share.
    """

    def add_minhash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            hashes, counts = shingle_hashes(Pieces.words(chunk["text"]), 3)
            minhashes = np.minimum.reduceat(
                hashes, lengths_to_offsets(counts[counts > 0])[:-1]
            )
            yield chunk.filter(counts > 0).append_column("family", pa.array(minhashes))

    labeled = (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select("label", "text")
    )
    hashed = with_small_arrow_batches(labeled).mapInArrow(
        add_minhash, "label int, text string, family bigint"
    )
    return materialize(
        top_n_per_group(hashed, ["family", "label"], ["text"], 1, "place").drop("place")
    )


def _count_tokens(examples: DataFrame) -> DataFrame:
    """Compute each `token`'s document frequency in `toxic` and `clean` texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            tokens = tokenize_texts(chunk["text"])
            symbols = np.sort(tokens.symbols())
            n_vocab = len(tokens.vocabulary)
            text_idx, token_ids = np.divmod(
                symbols[run_start_mask(symbols)], max(n_vocab, 1)
            )
            clean, toxic = np.bincount(
                chunk["label"].to_numpy()[text_idx] * n_vocab + token_ids,
                minlength=2 * n_vocab,
            ).reshape(2, -1)
            yield pa.record_batch(
                {"token": tokens.vocabulary, "toxic": toxic, "clean": clean}
            )

    counts = examples.select("label", "text").mapInArrow(
        count_partition, "token string, toxic bigint, clean bigint"
    )
    return counts.groupBy("token").agg(
        expr("sum(toxic) AS toxic"), expr("sum(clean) AS clean")
    )


def _select_cues(counts: DataFrame, config: ToxicityTrainingConfig) -> dict[str, float]:
    """Return the log-odds of the tokens and stems that are significantly more frequent in toxic texts."""
    n_toxic, n_clean = counts.selectExpr("sum(toxic)", "sum(clean)").first()
    if not n_toxic or not n_clean:
        return {}
    shares = {
        "toxic": n_toxic / (n_toxic + n_clean),
        "clean": n_clean / (n_toxic + n_clean),
    }
    stems = ", ".join(
        f"if(length(token) >= {n}, left(token, {n}) || '{STEM_MARK}', NULL)"
        for n in STEM_LENGTHS
    )
    candidates = counts.selectExpr(
        f"explode(array(token, {stems})) AS cue", "toxic", "clean"
    ).filter("cue IS NOT NULL")

    total = col("toxic") + col("clean")
    pseudocount = config.prior_count + config.prior_share * total
    rates = {label: col(label) / share + pseudocount for label, share in shares.items()}
    g_terms = [
        col(label) * log(greatest(label, lit(1)) / (total * share))
        for label, share in shares.items()
    ]
    significant = (
        candidates.groupBy("cue")
        .agg(expr("sum(toxic) AS toxic"), expr("sum(clean) AS clean"))
        .withColumns(
            {"log_odds": log(rates["toxic"] / rates["clean"]), "g": 2 * sum(g_terms)}
        )
        .filter(
            (col("log_odds") >= config.min_log_odds)
            & (col("g") >= config.min_g_statistic)
        )
    )
    return dict(
        significant.orderBy(desc("g"), "cue")
        .select("cue", "log_odds")
        .take(config.max_cues)
    )


def _scan(df: DataFrame, model: ToxicityModel, max_e_value: float) -> DataFrame:
    def scan_chunk(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        return model.scan(texts, max_e_value)

    return compute_text_metrics(df, scan_chunk, TOXICITY_SCORE_SCHEMA)


def _fit_null_distribution(
    clean_texts: DataFrame, model: ToxicityModel
) -> ExtremeValueParams:
    """Fit the tail of the segment scores in clean texts using the island method (Altschul et al., 2001).

    The cutoff is the median segment score, capped at the highest single-cue score. The fit adds `ASSUMED_SEGMENTS`
    pseudo-observations with decay 1, the value for true log-odds, and clips each segment's excess at `MAX_EXCESS`
    so that a mislabelled text can't distort it.
    """
    scanned = materialize(
        _scan(clean_texts.select("text"), model, math.inf).select(
            "n_tokens", "passages.log_odds"
        )
    )
    median = (
        scanned.select(explode("log_odds"))
        .agg(percentile_approx("col", 0.5, 10**6))
        .first()[0]
    )
    cutoff = min(median or min(model.cues.values()), max(model.cues.values()))
    tail_scores = F.filter("log_odds", lambda score: score >= cutoff)
    excess = aggregate(
        tail_scores,
        lit(0.0),
        lambda acc, score: acc + least(score - cutoff, lit(MAX_EXCESS)),
    )
    # Sum as decimals so the result doesn't depend on aggregation order.
    sums = scanned.agg(
        F.sum("n_tokens"),
        F.sum(size(tail_scores)),
        F.sum(excess.cast("decimal(28, 9)")),
    ).first()
    n_tokens, n_segments, excess = (float(value or 0) for value in sums)
    release_materialized(scanned)
    decay = min(1.0, (n_segments + ASSUMED_SEGMENTS) / (excess + ASSUMED_SEGMENTS))
    return ExtremeValueParams(
        decay, math.log((n_segments + 1) / (n_tokens + 1)) + decay * cutoff
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train on the full text of at most `config.max_training_rows` documents drawn by `training_sample`.

    Texts without words are skipped. If either class is missing or no cue is significant, the model flags nothing.
    """
    examples = _deduplicate_examples(
        docs, training_sample(labels, label, config.max_training_rows)
    )
    is_holdout = expr(
        f"label = 0 AND pmod(xxhash64(family), {config.calibrate_every}) = 0"
    )
    counts = materialize(_count_tokens(examples.filter(~is_holdout)))
    prior = examples.selectExpr(
        "ln((count_if(label = 1) + 1) / (count_if(label = 0) + 1))"
    ).first()[0]
    # Cap the prior so a text with no evidence scores below 0.5 even if most labelled texts are toxic.
    model = ToxicityModel(_select_cues(counts, config), prior=min(prior, 0.0))
    if model.cues:
        toxic_scores = _scan(examples.filter("label = 1").select("text"), model, 0.0)
        non_cue_rate = toxic_scores.selectExpr(
            "(sum(n_tokens - n_cues) + 1) / (sum(n_tokens) + 2)"
        ).first()[0]
        model = replace(model, background=math.log(non_cue_rate))
        model = replace(
            model, chance=_fit_null_distribution(examples.filter(is_holdout), model)
        )
    release_materialized(examples, counts)
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_e_value: float = 0.01
) -> DataFrame:
    """Return `doc_id` and the `TOXICITY_SCORE_SCHEMA` columns for each row of `docs`.

    `score` is the probability that the text is toxic; `p_value` is the probability that a clean text scores at least
    as high. `passages` lists, in order, the segments whose E-value (expected count in a clean text of the same length)
    is at most `max_e_value`, with zero-based offsets and lengths in tokens.

    The score depends only on the text. Null or empty texts get the minimum score and no passages. Null ids and
    duplicate rows are scored normally, and other columns are ignored.
    """
    return _scan(docs.select("doc_id", "text"), model, max_e_value)


def filter_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the rows of `docs` with a toxicity score below `threshold`, unchanged."""

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        results = [
            model.scan(chunk["text"])
            for chunk in chunks([pa.record_batch({"text": texts})])
        ]
        return pa.array(np.concatenate([result["score"] for result in results]))

    return with_small_arrow_batches(docs).filter(score_texts("text") < threshold)
