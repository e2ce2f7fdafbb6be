"""From raw documents to the token ids of clean, packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
Every stage except the last preserves its input schema. See the underlying operators for how
null, empty and duplicate rows are handled.

    spark-submit corpus_pipeline.py CORPUS OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, zeroifnull

from tidemark.folders import Folder
from tidemark.llm.corpus import (
    set_default_arrow_batch_size,
    read_documents,
    read_table,
    read_or_materialize,
)
from tidemark.llm.decontamination import drop_contaminated
from tidemark.llm.jaccard import drop_near_duplicates
from tidemark.llm.packing import pack_pieces
from tidemark.llm.queries import (
    SEQUENCE_TOKENS,
    TOXICITY_THRESHOLD,
    training_labels,
    training_pieces,
)
from tidemark.llm.secret_scan import fit_fdr_thresholds, redact_secrets
from tidemark.llm.toxicity import drop_toxic, fit_toxicity
from tidemark.session import build_session
from tidemark.workspace import create_scratch_folder, scratch_scope, write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the labelled corpus and drop toxic documents. Null texts are kept."""
    model = fit_toxicity(read_documents(spark, sf_dir), training_labels(spark, sf_dir))
    return drop_toxic(docs, model, TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (lowest id) per near-duplicate cluster. Texts with no words aren't clustered."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and adjust `n_chars` if present. No rows are dropped."""
    thresholds = fit_fdr_thresholds(docs)
    if "n_chars" not in docs.columns:
        return redact_secrets(docs, thresholds)
    n_chars = col("n_chars")
    text_length = zeroifnull(length("text"))
    redacted_df = redact_secrets(
        docs.withColumn("n_chars", n_chars - text_length), thresholds
    )
    return redacted_df.withColumn("n_chars", n_chars + text_length)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize, split and pack documents into 1,024-token sequences. Null text counts as empty."""
    return pack_pieces(training_pieces(docs), capacity=SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the documents in `sf_dir`.

    Each stage's output is kept in shared scratch storage until the next has been written.
    """
    df = read_documents(spark, sf_dir)
    previous_folder = None
    for name, stage_fn in STAGES:
        folder = create_scratch_folder(spark)
        with scratch_scope():
            df = write_table(stage_fn(spark, df, sf_dir), f"{folder.path}/{name}")
        if previous_folder is not None:
            previous_folder.remove()
        previous_folder = folder
    return df


def run_resumably(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like `run`, but checkpoint each stage under `output` and resume after the last completed one.

    The corpus must not change between attempts. Raises ValueError if `output` was created for a
    different corpus directory.
    """
    set_default_arrow_batch_size(spark)
    corpus_path = Folder(spark, sf_dir).path
    metadata_df = spark.range(1).select(lit(corpus_path).alias("corpus"))
    (recorded_path,) = read_or_materialize(
        spark, f"{output}/source", lambda: metadata_df
    ).first()
    if recorded_path != corpus_path:
        raise ValueError(f"{output} holds the results of {recorded_path}")

    def run_stages(n_stages: int) -> DataFrame:
        if n_stages == 0:
            return read_documents(spark, sf_dir)
        name, stage_fn = STAGES[n_stages - 1]
        return read_or_materialize(
            spark,
            f"{output}/{name}",
            lambda: stage_fn(spark, run_stages(n_stages - 1), sf_dir),
        )

    return run_stages(len(STAGES))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="a shared folder for the results; name it again to resume"
    )
    args = parser.parse_args()
    pieces_df = run_resumably(
        build_session("corpus pipeline"), args.corpus, args.output
    )
    print(pieces_df.inputFiles()[0].rpartition("/")[0])


if __name__ == "__main__":
    main()
