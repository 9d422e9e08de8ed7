"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input folder. Every stage
except the last preserves its input columns, regardless of their names, and every stage returns an
empty DataFrame for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch import scratch
from keelwatch.llm import queries
from keelwatch.llm.mixing import apply_mix_plan
from keelwatch.llm.simhash import deduplicate_by_group


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labels in ``sf_dir``.

    The score depends only on the text, so duplicate rows get the same result. Null text is treated
    as non-toxic.
    """
    prediction = queries.train_toxicity_model(docs, sf_dir).verdict(spark)
    return docs.filter(prediction["score"] < queries.TOXICITY_THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash group, keeping the smallest id. Texts with no words form one group."""
    return deduplicate_by_group(docs, queries.find_near_duplicate_groups(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and recompute ``n_chars`` if present.

    No rows are dropped, even if their text becomes empty. Null text and its count are unchanged.
    """
    deduped_df = queries.remove_duplicate_passages(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduped_df.withColumn("n_chars", F.coalesce(length, "n_chars"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows by the mix plan, up to three times each. Rows with no words are dropped."""
    return apply_mix_plan(docs, queries.build_mix_plan(docs)).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequence pieces with their token ids.

    Every copy of a duplicate row is packed. Null text is treated as empty.
    """
    return queries.build_sequence_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix),
    ("packing", pack),
]


def _apply_stages(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.stage_outcome(spark, name, partial(stage, spark, docs, sf_dir))
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage as Parquet."""
    return scratch.stage_outcome(spark, "corpus", partial(_apply_stages, spark, sf_dir))
