"""From raw documents to token ids for training, in five stages.

Toxic documents go, then lines that a source repeats on many of its pages, then all but
one of each group of similar documents; what is left is mixed by source along a
curriculum and encoded. Each stage is written and read again before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm.boilerplate import drop_site_lines
from salesflow.llm.byte_bpe import encode_texts, open_codec
from salesflow.llm.curriculum import mix_documents
from salesflow.llm.similar_texts import one_of_each
from salesflow.llm.text import read_documents
from salesflow.llm.toxicity import learn_from_labels, score_toxicity
from salesflow.session import stored
from salesflow.sources.tables import read_table

TOXIC = 0.3
# A line on more of a source's documents than this share is not their own text.
SOURCE_RATIO = 0.005


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity limit, by a tagger learnt from the labelled ones."""
    tagger = learn_from_labels(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, tagger).where(F.col("toxicity") < TOXIC).select(docs.columns)


def without_site_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without their source's repeated lines.

    A source mixes many sites, so its notices and banners are on few of its documents.
    Copies of documents repeat as a whole; they are left to the search for similar
    documents, which keeps one of them.
    """
    return drop_site_lines(docs, "text", "source", max_ratio=SOURCE_RATIO, min_pages=5, max_loss=0.5).withColumn("n_chars", F.length("text").cast("long"))


def without_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group with similar five-word runs."""
    return one_of_each(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, each as often as its source's target asks for."""
    return mix_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids."""
    return encode_texts(docs, open_codec())


STAGES = [
    ("toxicity", without_toxic),
    ("site lines", without_site_lines),
    ("similar documents", without_similar),
    ("curriculum", mixed),
    ("token ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
