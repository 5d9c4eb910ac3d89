"""Table readers for a crawled corpus, and the settings used to prepare it for training."""

import os
from dataclasses import dataclass
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ironquarry.llm.byte_bpe import ByteBPE, read_ranks
from ironquarry.llm.labelled import is_held_out
from ironquarry.llm.mixing import MAX_SOURCES, Mixture
from ironquarry.sources.storage import literal_path

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2

# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)

# Fraction of documents to sample based on their similarity to the benchmark.
RESAMPLE_FRACTION = 0.05

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# (host, path, action)
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


@dataclass(frozen=True)
class Corpus:
    """Reader for a corpus directory that stores each table as `<name>.parquet`."""

    spark: SparkSession
    root: str

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(literal_path(f"{self.root}/{name}.parquet"))

    def documents(self) -> DataFrame:
        """Read the documents table: (doc_id, text, lang, source, n_chars)."""
        return self._read("documents")

    def pages(self) -> DataFrame:
        """Read the pages table: (page_id, url, html)."""
        return self._read("pages")

    def benchmark(self) -> DataFrame:
        """Read the benchmark table: (item_id, text)."""
        return self._read("benchmark")

    def conversations(self) -> DataFrame:
        """Read the conversations table: (conv_id, turn, role, text)."""
        return self._read("conversations")

    def training_labels(self, label_col: str) -> DataFrame:
        """Read (doc_id, label) from the `quality` or `toxic` column, excluding the 20% holdout."""
        labels = self._read("labels").where(~is_held_out())
        return labels.select("doc_id", col(label_col).alias("label"))


def build_training_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture 1.5x the corpus size, capped at 2 epochs per source. Null sorts last."""
    source_rows = docs.select("source").distinct().take(MAX_SOURCES + 1)
    sources = sorted(
        (name for (name,) in source_rows), key=lambda name: (name is None, name)
    )
    return Mixture(dict(zip(sources, cycle(SOURCE_WEIGHTS))), scale=1.5, max_epochs=2)


def load_training_vocabulary(
    spark: SparkSession, directory: str | None = None
) -> ByteBPE:
    """Load the multilingual vocabulary from `directory`, which defaults to $TOKENIZER_DIR."""
    path = os.path.join(directory or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return ByteBPE(spark, read_ranks(path))
