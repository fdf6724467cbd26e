"""The corpus operators over the tables of a folder.

Each function takes a session and the folder, and covers the whole table.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from macrolens.llm import (bpe, collocations, exact_duplicates, fingerprints, main_text, mixing,
                           near_duplicates, packing, quality, search, section_tokens, toxicity,
                           warc)
from macrolens.session import fresh_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def rank_file(folder: str | None = None) -> str:
    """The vocabulary's rank file in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def new_index(spark: SparkSession) -> str:
    """An empty digest index for a run over a whole table."""
    path = fresh_dir(spark, "digest-index")
    return exact_duplicates.open_index(spark, path.rpartition("/")[2].replace("-", "_"), path)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences packed from all documents."""
    return packing.pack_documents(read(spark, folder, "documents"), rank_file())


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Chunk fingerprints of all documents, and how well they survive an edit."""
    return fingerprints.edit_probe(read(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back."""
    return warc.archive_round_trip(read(spark, folder, "pages"), fresh_dir(spark, "archives"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat the text of another, by a new digest index."""
    return exact_duplicates.exact_duplicates(read(spark, folder, "documents"), new_index(spark))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded to token ids and decoded again."""
    return bpe.encode_and_decode(read(spark, folder, "documents"), rank_file())


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document."""
    return section_tokens.count_by_line(read(spark, folder, "documents"), rank_file())


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share 85 % of their three-word shingles."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"), size=3, percent=85)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_text.main_text(read(spark, folder, "pages"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity and toxic spans of every document."""
    return toxicity.toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document."""
    return quality.quality(read(spark, folder, "documents"), read(spark, folder, "labels"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of two to five words in each language."""
    return collocations.collocations(read(spark, folder, "documents"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.rank_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """A mix of 1.5 times all words in which the sources weigh 3, 1, 2 in turn."""
    docs = read(spark, folder, "documents")
    weights = mixing.weigh_in_turn(docs.select("source").distinct(), [3, 1, 2])
    return mixing.mix_sources(docs, weights)
