"""From crawled documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept and returns documents
with the same columns; the last returns the packed sequences. Every stage's
result is written as Parquet and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.mixing import mix_documents
from hirescope.llm.packing import cut_documents, pack_pieces
from hirescope.llm.quality import learn_quality, quality_score
from hirescope.llm.shingle_join import similar_documents
from hirescope.llm.storage import written_table
from hirescope.llm.tokens import tokenizer_file

LEAST_QUALITY = 0.3
SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
SOURCE_WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3
SEQUENCE_TOKENS = 2048


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, learned from the labels, does not reject."""
    model = learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality_score(model, F.col("text")) >= LEAST_QUALITY)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near copies.

    Documents without words belong to no group and stay. If ids are missing or
    repeated, rows are numbered, and the first row of a group stays.
    """
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row")
    unclear = docs.groupBy("doc_id").count().where("doc_id is null or count > 1")
    if unclear.isEmpty():
        numbered = docs.select(row, F.col("doc_id").alias("number"))
    else:
        numbered = written_table(docs.select(row, F.monotonically_increasing_id().alias("number")),
                                 "numbered-documents")
    classes = similar_documents(numbered.select(F.col("number").alias("doc_id"), "row.text"),
                                SHINGLE_WORDS, SIMILAR_PERCENT)
    copies = written_table(classes.where("doc_id <> component_id")
                           .select(F.col("doc_id").alias("number")), "similar-copies")
    return numbered.join(copies, "number", "left_anti").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as its source's target weight asks for."""
    return mix_documents(docs, SOURCE_WEIGHTS, MOST_EPOCHS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, each piece with its place in a packed sequence."""
    pieces = cut_documents(docs, tokenizer_file(), SEQUENCE_TOKENS)
    return pack_pieces(written_table(pieces, "corpus-pieces"), SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_good_quality),
    ("near_copies", keep_one_of_similar),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written_table(stage(spark, docs, sf_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
