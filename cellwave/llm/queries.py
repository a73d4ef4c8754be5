"""Named queries that each run a corpus operator on a full table in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession

from cellwave.functions import literal
from cellwave.llm.bpe import encode_texts
from cellwave.llm.embeddings import cluster_embeddings
from cellwave.llm.license_catalog import build_standard_catalog
from cellwave.llm.licenses import scan_licenses
from cellwave.llm.mixing import MixtureLevel, MixtureConfig, sample_mixture, lookup_expr
from cellwave.llm.passages import report_passages
from cellwave.llm.quality_model import TrainingConfig, fit_quality_model, score_quality
from cellwave.llm.quality_rules import evaluate_documents
from cellwave.llm.rows import read_table
from cellwave.llm.simhash import cluster_by_simhash
from cellwave.llm.templates import extract_main_text
from cellwave.llm.vocabulary import Vocabulary, load_vocabulary

# The domain of each curated source. Any other source counts as web text.
DOMAINS = {
    **dict.fromkeys(("src10", "src11", "src12", "src13", "src14"), "knowledge"),
    **dict.fromkeys(("src15", "src16", "src17", "src18", "src19"), "books"),
}
_DOMAIN_EXPR = lookup_expr(
    "source", {source: literal(name) for source, name in DOMAINS.items()}, "'web'"
)

TRAINING_MIXTURE = MixtureConfig(
    levels=(
        MixtureLevel(
            "domain", _DOMAIN_EXPR, {"web": 0.5, "knowledge": 0.3, "books": 0.2}
        ),
        MixtureLevel(
            "lang",
            "lang",
            {"en": 0.5, "es": 0.2, "de": 0.15, "fr": 0.15},
            default_weight=0.02,
        ),
        MixtureLevel("source", "source"),
    )
)


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the lowercase vocabulary with end-of-word markers (from $TOKENIZER_DIR by default)."""
    return load_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return cluster_by_simhash(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good, holding out 20% from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = "crc32(string(doc_id)) % 5 <=> 0"
    model = fit_quality_model(
        docs, labels.filter(f"NOT ({held_out})"), TrainingConfig(("n_chars",))
    )
    return score_quality(docs, model).selectExpr(
        "doc_id", f"{held_out} AS held_out", "score", "int(score >= 0.3D) AS predicted"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-neighbour count and near-duplicate cluster."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents to match the target domain, language and source weights."""
    return sample_mixture(read_table(spark, data_dir, "documents"), TRAINING_MIXTURE)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing its host's boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_texts(docs, load_word_vocabulary(), decoded=True).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(token_ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passages each document duplicates from earlier ones, and its text without them."""
    return report_passages(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules calibrated for its language."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return evaluate_documents(docs, labels)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest and the known licences it matches or contains."""
    return scan_licenses(
        read_table(spark, data_dir, "documents"), build_standard_catalog(spark)
    )
