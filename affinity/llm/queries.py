"""Queries that run each operator with its default parameters on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from affinity.llm.corpus import in_fold, read_documents, read_table
from affinity.llm.decontamination.matching import flag_contamination
from affinity.llm.language_id import fit_language_classifier, identify_languages
from affinity.llm.lm.scoring import score_texts
from affinity.llm.near_duplicates.groups import find_near_duplicate_groups
from affinity.llm.packing.sequences import pack_documents, explode_pieces
from affinity.llm.quality.classifier import classify_quality
from affinity.llm.secrets.candidates import CERTAIN_KINDS, KINDS
from affinity.llm.secrets.labelling import label_findings
from affinity.llm.secrets.scanner import fit_scanner, scan_documents
from affinity.llm.toxicity.classifier import fit_toxicity, score_toxicity
from affinity.plans.joins import sized_join

CLASSIFIER_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 2)."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained without the 20% held-out fold."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(CLASSIFIER_TEST_FOLD)
    predictions = identify_languages(
        docs, fit_language_classifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and whether it is within its language's threshold.

    The model is trained on documents labelled high quality, excluding the 20% held-out fold.
    """
    held_out = in_fold(CLASSIFIER_TEST_FOLD)
    docs = _read_labelled_documents(spark, data_dir, "quality")
    classified = classify_quality(docs, trusted=(col("label") == 1) & ~held_out)
    return classified.select(
        "doc_id", held_out.alias("held_out"), *classified.columns[1:]
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of high-confidence matches.

    A span covers the rule's full match, so an assignment starts at its name. Spans are sorted by start, then by rule.
    """
    docs = read_documents(spark, data_dir)
    scanned = scan_documents(docs, fit_scanner(label_findings(docs)))

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def to_sortable_span(finding: Column) -> Column:
        span = concat_ws(":", finding["kind"], finding["match_start"], finding["end"])
        return struct(
            finding["match_start"],
            array_position(lit(list(KINDS)), finding["kind"]),
            span.alias("span"),
        )

    def format_spans(findings: Column) -> Column:
        return array_join(
            sort_array(transform(findings, to_sortable_span))["span"], ","
        )

    return scanned.select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in CERTAIN_KINDS
        ),
        sha2(format_spans(filter_findings(*CERTAIN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under word unigram and trigram models fit on 80% of the corpus."""
    scores = score_texts(
        read_documents(spark, data_dir), learn=~in_fold(LANGUAGE_MODEL_TEST_FOLD)
    )
    return scores.withColumn("learned", ~col("learned")).withColumnRenamed(
        "learned", "held_out"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed sequences, with a checksum of its token ids."""
    pieces = explode_pieces(
        pack_documents(read_documents(spark, data_dir), tokenizer_path)
    )
    return pieces.drop("ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a neural network trained without the 20% held-out fold."""
    held_out = in_fold(CLASSIFIER_TEST_FOLD)
    model = fit_toxicity(
        _read_labelled_documents(spark, data_dir, "toxic").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scores = score_toxicity(read_documents(spark, data_dir), model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, whether it holds a benchmark item, as it stands or with other numbers, names and units."""
    return flag_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def _read_labelled_documents(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read all documents with column ``name`` of ``labels`` as ``label``: null if missing, the maximum if several."""
    labels = (
        read_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.max(name).alias("label"))
    )
    return sized_join(read_documents(spark, data_dir), labels, "doc_id", "left")
