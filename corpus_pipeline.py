"""From raw documents to packed training sequences, one stored table after another.

Each stage takes the session, the documents its predecessor kept and the folder of input
tables.  Every stage but the last returns the columns of the documents it was given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.llm.mixing import alternating_weights, mixture
from fareloom.llm.near_duplicates import near_duplicates
from fareloom.llm.packing import pack_sequences
from fareloom.llm.quality import apply_rules
from fareloom.llm.repeated_passages import remove_repeated_passages
from fareloom.llm.storage import small_side, stored
from fareloom.llm.tokens import tokenizer_file
from fareloom.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that a quality rule rejects.

    A null or empty text is rejected.  Repeated rows are judged alike and stay repeated; an empty table stays empty.
    """
    return apply_rules(docs.select("text", F.struct("*").alias("row"))).where("rejected_by is null").select("row.*")


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """``docs`` with one of the rows that share a ``doc_id``; only such rows are shuffled."""
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return docs
    side = small_side(repeated, F.lit(16))
    return docs.join(side, "doc_id", "left_anti").select(docs.columns) \
        .unionByName(docs.join(side, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of documents that are 80% alike in five-word shingles, keep the one with the smallest id.

    Of rows with the same ``doc_id`` one is kept, and none without an id.  A null or empty text is like no other and stays.
    """
    docs = one_row_per_id(docs.where("doc_id is not null"))
    dropped = stored(near_duplicates(docs).where("not kept").select("doc_id"), "duplicate-ids")
    return docs.join(small_side(dropped, F.lit(16)), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take passages of 50 words found in two or more places out; texts without any stay as they are.

    Ids must be unique, as the stage before leaves them.  A text that is repeated in full is dropped, a null or
    empty one stays.
    """
    beside = F.struct(*[c for c in docs.columns if c != "text"])
    left = remove_repeated_passages(docs, keep_spacing=True, beside=beside).where("n_removed = 0 or kept <> ''")
    columns = {c: F.col("beside")[c] for c in docs.columns if c != "text"} | {"text": F.col("kept")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("kept").cast(docs.schema["n_chars"].dataType)
    return left.select(*[columns[c].alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or drop documents so that sources have their weights' shares of all words.

    Ids must be unique, as earlier stages leave them.  Documents without a source are a source of their own.  Texts without
    words, null ones included, come once or not at all, by their source's share.
    """
    copies = stored(mixture(docs, alternating_weights(docs)).select("doc_id", "copies"), "document-copies")
    return docs.select("doc_id", F.struct("*").alias("row")).join(small_side(copies, F.lit(24)), "doc_id") \
        .select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def pack_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pieces of all documents in training sequences of 1,024 tokens; a null or empty text is its end token alone."""
    return pack_sequences(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2, capacity=1024)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("source mixture", mix_sources),
    ("sequence packing", pack_documents),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents in the folder ``tables``."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
