"""Corpus preparation queries over a folder of tables: ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.

Each takes the session and the folder, applies one operator to the whole table and returns its result by ``doc_id``
(or ``vec_id``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.llm.language import fit_language_model, identify_language
from leaselens.llm.near_duplicates import near_duplicates
from leaselens.llm.neighbours import nearest_neighbours
from leaselens.llm.packing import pack
from leaselens.llm.quality import apply_quality_rules
from leaselens.llm.resampling import resample
from leaselens.llm.secret_scan import SecretModel, find_candidates, fit_secret_model, label_by_format, scan_secrets
from leaselens.llm.substring_dedup import remove_earlier_passages
from leaselens.llm.suffix_dedup import remove_repeated_strings
from leaselens.llm.tokens import encoded_digests, vocabulary_path
from leaselens.llm.toxicity import fit_toxicity_model, score_toxicity
from leaselens.llm.url_filter import Rule, filter_urls

#: Commercial sites are wanted, but for English pages outside the main host; so are networks, but for two languages.
URL_RULES = [Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
             Rule("block", "net", "/es/"), Rule("block", "net", "/fr/")]


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def repeated_strings_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur elsewhere too."""
    docs = documents(spark, root).select("doc_id", "text")
    return remove_repeated_strings(docs, window=200).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates (similarity of 0.85 or more) of each document, and the one to keep."""
    return near_duplicates(documents(spark, root), percent=85).drop("group_id", "digest")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of each document's tokens in training sequences of 1024."""
    return pack(documents(spark, root), vocabulary_path("byte_bpe_50k.tiktoken"), capacity=1024, end_id=2)


def learn_secrets(docs: DataFrame) -> SecretModel:
    """A model trained on a sample of the secrets and of the harmless candidates in all documents, labelled by their formats."""
    return fit_secret_model(label_by_format(find_candidates(docs)))


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """The secrets in each document: where they are and how sure that is."""
    docs = documents(spark, root).select("doc_id", "text")
    return scan_secrets(docs, learn_secrets(docs)).drop("text")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, learned from the labels of three folds out of four."""
    docs = documents(spark, root).select("doc_id", "text")
    learned = spark.read.parquet(f"{root}/labels.parquet").where(_fold(4) != 2)
    scored = score_toxicity(docs, fit_toxicity_model(docs, learned))
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the tokens of each document, and of the bytes that they decode to."""
    docs = documents(spark, root).select("doc_id", "text")
    return encoded_digests(docs, vocabulary_path("byte_bpe_multi_50k.tiktoken")).drop("text")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors found for every twentieth vector."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of each document, and whether the rules keep it."""
    return apply_quality_rules(documents(spark, root).select("doc_id", "text")).drop("text", "rejected_by")


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, learned from the labels of four folds out of five."""
    docs = documents(spark, root).select("doc_id", "text", "lang")
    model = fit_language_model(docs.where(_fold(5) != 0))
    return identify_language(docs.drop("lang"), model).select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def earlier_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the 13-word passages that earlier documents have."""
    docs = documents(spark, root).select("doc_id", "text")
    return remove_earlier_passages(docs, least=13).select("doc_id", "n_words", "n_removed", "kept_sha256")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the address of each page is allowed, by the rules for its host and path or those for its other addresses."""
    return filter_urls(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html"), URL_RULES)


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents, drawn so that their words resemble those of the benchmark texts."""
    return resample(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"), percent=25)
