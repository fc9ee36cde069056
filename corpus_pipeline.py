"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it left, and the folder of the tables.  All but the
last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.llm.language import UNDETERMINED, fit_language_model, identify_language
from leaselens.llm.near_duplicates import near_duplicates
from leaselens.llm.packing import pack
from leaselens.llm.queries import documents, learn_secrets
from leaselens.llm.repeats import text_digest
from leaselens.llm.secret_scan import redact_secrets
from leaselens.llm.suffix_dedup import remove_repeated_strings
from leaselens.llm.tokens import vocabulary_path
from leaselens.session import work_dir


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, and all other columns in ``others``, where their names clash with none that an operator adds."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", (F.struct(*others) if others else F.lit(None)).alias("others"))


def _unpacked(packed: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like``, with ``n_chars`` counted anew where there is one."""
    fresh = {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if "n_chars" in like.columns:
        fresh["n_chars"] = F.length("text").cast(like.schema["n_chars"].dataType)
    return packed.select(*[fresh.get(c, F.col("others")[c]).alias(c) for c in like.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a letter, and those whose language is unclear (no language has a probability of 0.5).

    If no document names its language, there is none to learn; then only documents without a letter are dropped.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    named = identify_language(_packed(docs), model)
    return _unpacked(named.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= 0.5)), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates; of repeated rows, one.

    If several texts of a group share that id, the one with the smallest digest stays.
    """
    alone = F.concat_ws("/", "doc_id", F.hex("digest"))
    kept = (near_duplicates(docs).where("kept").groupBy(F.coalesce(F.hex("group_id"), alone).alias("g"))
            .agg(F.min(F.struct("digest", "doc_id")).alias("one")).select(F.col("one.doc_id").alias("kept_id"), F.col("one.digest").alias("kept_digest")))
    rows = _packed(docs).withColumn("digest", text_digest("text"))
    same = rows["doc_id"].eqNullSafe(kept["kept_id"]) & (rows["digest"] == kept["kept_digest"])
    return _unpacked(rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "digest"]), docs)


def remove_shared_strings(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut out strings of 200 bytes that occur more than once; documents of which nothing is left go."""
    left = remove_repeated_strings(_packed(docs)).where("kept != ''")
    return _unpacked(left.withColumnRenamed("kept", "text"), docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets by a mask."""
    return _unpacked(redact_secrets(_packed(docs), learn_secrets(docs)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return pack(docs, vocabulary_path("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_strings", remove_shared_strings),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the session's shared folder before the next one reads it."""
    folder = work_dir(spark, "corpus-pipeline")
    docs = documents(spark, root)
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
