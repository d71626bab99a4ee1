"""Corpus configuration shared by the queries and the pipeline: URL rules, mixture weights and holdout splits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, when

from matchlake.llm.columns import count_matches, sanitize_text
from matchlake.llm.mixing import MixtureLevel, Mixture, mix
from matchlake.llm.quality_classifier import QualityModel, fit_quality_model
from matchlake.llm.toxicity import ToxicityModel
from matchlake.llm.toxicity_training import fit_toxicity_model
from matchlake.llm.url_filter import UrlRule

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

# Sources in each curated domain. All other sources default to the web domain.
DOMAIN_SOURCES = {
    "encyclopedias": ("src1", "src2"),
    "books": ("src3", "src4", "src5"),
    "news": ("src6", "src7", "src8", "src9"),
}

MIXTURE = Mixture(
    levels=(
        MixtureLevel(
            "domain", {"web": 50, "books": 20, "encyclopedias": 15, "news": 15}
        ),
        MixtureLevel("lang", {"en": 55, "de": 15, "es": 15, "fr": 15}, default=5),
        MixtureLevel("source"),
    ),
    max_epochs=2,
)

# For each label, the number of folds into which the ids are hashed, and the fold that is held out.
HELD_OUT_FOLDS = {"quality": (3, 1), "toxic": (5, 0)}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(label: str = "quality") -> Column:
    """Return true for ids in the deterministic holdout fold used to evaluate the ``label`` classifier."""
    num_folds, held_out_fold = HELD_OUT_FOLDS[label]
    return crc32(col("doc_id").cast("string")) % num_folds == held_out_fold


def train_quality_classifier(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labelled documents in ``data_dir``, excluding the holdout fold."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def train_toxicity_classifier(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity classifier on the labelled documents in ``data_dir``, excluding the holdout fold."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out("toxic"))
    return fit_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def mix_by_words(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Map each document's source to a ``domain`` and build the mixture, using word counts as token counts."""
    domain_cases = (
        when(col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    return mix(
        documents.withColumn("domain", coalesce(*domain_cases, lit("web"))),
        mixture,
        count_matches(sanitize_text("text")),
    )
