"""Process crawled documents into a tokenized training mixture.

Each stage is a function of (spark, docs, sf_dir), where `sf_dir` is the directory containing the
corpus tables. Its output is written to Parquet and read back as the next stage's input. Every
stage except the last preserves its input columns. Null text is treated as empty, long text is
never truncated, and empty input produces empty output.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from ironquarry.llm import corpus
from ironquarry.llm.byte_bpe import encode_documents
from ironquarry.llm.exact_dedup import drop_exact_duplicates
from ironquarry.llm.mixing import mix_sources, prose_quality_weight
from ironquarry.llm.queries import round_trip_digests
from ironquarry.llm.simhash import drop_near_duplicates
from ironquarry.llm.toxicity import drop_toxic, train_classifier
from ironquarry.session import create_session
from ironquarry.sources import storage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring at or above their language's toxicity threshold.

    All rows are kept if the training labels do not include both classes.
    """
    tables = corpus.Corpus(spark, sf_dir)
    labels = tables.training_labels("toxic")
    return drop_toxic(docs, labels, train_classifier(tables.documents(), labels))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the highest ID."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each cluster of SimHash near-duplicates, keeping one row with the lowest ID."""
    return drop_near_duplicates(docs, corpus.SHINGLE_WORDS, corpus.MAX_HAMMING_DISTANCE)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the training mixture, emitting each row 0, 1 or 2 times."""
    return mix_sources(
        docs, corpus.build_training_mixture(docs), quality=prose_quality_weight()
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token IDs and round-trip verification digests for every row, including duplicates."""
    vocabulary = corpus.load_training_vocabulary(spark)
    encoded_df = encode_documents(docs, vocabulary, decode=True)
    return encoded_df.select("doc_id", "lang", "source", "ids", *round_trip_digests())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mix_sources", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each output in shared scratch storage.

    A stage's temporary tables and intermediate input are deleted once its output is written.
    """
    docs = corpus.Corpus(spark, sf_dir).documents()
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = storage.create_scratch_folder(spark, name)
        with storage.passing_scratch(spark):
            docs = storage.store(stage(spark, docs, sf_dir), stage_dir.path)
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output: str
) -> dict[str, int]:
    """Run all stages, checkpoint each to `output`/<stage>, and return per-stage row counts.

    An interrupted run resumes from its first incomplete stage, so the input tables must not change
    between attempts. Raises `FileExistsError` if `output` contains anything other than a run for
    the same input directory.
    """
    docs = corpus.Corpus(spark, sf_dir).documents()
    row_counts = {}
    if not storage.claim_folder(spark, output, "_tables", sf_dir):
        raise FileExistsError(
            f"{output} holds something other than a run over {sf_dir}"
        )
    for name, stage in STAGES:
        stage_dir = f"{output}/{name}"
        if not storage.exists(spark, f"{stage_dir}/_SUCCESS"):
            with storage.passing_scratch(spark):
                storage.replace_output(
                    stage(spark, docs, sf_dir), stage_dir, DataFrameWriter.parquet
                )
        docs = spark.read.parquet(storage.literal_path(stage_dir))
        row_counts[name] = docs.count()
    return row_counts


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    args = parser.parse_args(argv)
    for name, row_count in run_with_checkpoints(
        create_session(), args.tables, args.output
    ).items():
        print(f"{name}: {row_count:,} rows")


if __name__ == "__main__":
    main()
