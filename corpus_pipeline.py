"""Five-stage pipeline that turns raw documents into token files for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage;
``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables. Every
stage but the last filters its input and preserves its columns. Text is never truncated, and empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from outlay.llm.decontamination import drop_contaminated
from outlay.llm.minhash import drop_near_duplicates
from outlay.llm.mixing import MixtureConfig, mix_sources
from outlay.llm.quality import drop_low_quality, fit_quality_model
from outlay.llm.queries import read_table, store_tokens, read_training_labels
from outlay.workspace import working_tables

# Mixing runs after deduplication, so rebalance the sources without repeating any document.
RECIPE = MixtureConfig(budget=0.9, max_epochs=1.0)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on the labelled documents and drop rows that score below 0.3.

    Null text is scored as empty text, and duplicate rows are kept or dropped together. If there
    are no labels, all rows are kept.
    """
    model = fit_quality_model(docs, read_training_labels(spark, sf_dir, "quality"))
    return drop_low_quality(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with 80% five-word shingle overlap, keeping each cluster's lowest id.

    Duplicate rows are reduced to one. Rows with no words or no id are not clustered and are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text overlaps a benchmark item; rows with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 90% of the corpus by word count, downsampling the larger sources.

    Null is treated as a separate source, and rows with the same id are sampled together.
    """
    return mix_sources(docs, RECIPE).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token store, read it back and return each row's location, length and checksum.

    Null or empty text is stored as just the end token id. Duplicate rows are stored separately.
    """
    return store_tokens(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_files", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing intermediates as Parquet to the shared directory."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with working_tables(spark) as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)
